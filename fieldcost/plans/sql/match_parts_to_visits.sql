WITH overlapping AS (
    SELECT p.row_id, v.row_id AS visit_row_id,
           date_diff('second', greatest(visit_start, time_on_site), least(visit_end, time_off_site))
               AS seconds
    FROM {merge_part_history} p JOIN {timed_visits} v ON job_number = job_id AND v.engineer = p.engineer
    WHERE visit_start IS NOT NULL AND visit_end IS NOT NULL AND seconds > 0
)
SELECT row_id AS part_row_id, job_id, part_number,
       first(o.visit_row_id ORDER BY seconds DESC, o.visit_row_id) AS visit_row_id,
       max(seconds) AS overlap_seconds, count(seconds) AS candidates
FROM {merge_part_history} LEFT JOIN overlapping o USING (row_id)
GROUP BY row_id, job_id, part_number
