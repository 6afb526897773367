SELECT a.row_id AS first_row_id, b.row_id AS second_row_id, engineer,
       date_diff('second', b.time_on_site, least(a.time_off_site, b.time_off_site)) AS overlap_seconds,
       (a.job_number = b.job_number) IS TRUE AS same_job
FROM {timed_visits} a JOIN {timed_visits} b USING (engineer)
WHERE (a.time_on_site, a.row_id) < (b.time_on_site, b.row_id) AND overlap_seconds > 0
