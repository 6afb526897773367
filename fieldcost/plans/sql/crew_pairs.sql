WITH meetings AS (
    SELECT a.engineer AS engineer_a, b.engineer AS engineer_b, job_number,
           greatest(a.time_on_site, b.time_on_site) AS met,
           least(a.time_off_site, b.time_off_site) AS parted
    FROM {timed_visits} a JOIN {timed_visits} b USING (job_number, site_name)
    WHERE a.engineer < b.engineer
)
SELECT engineer_a, engineer_b, count(*) AS meetings,
       sum(date_diff('second', met, parted))::BIGINT AS shared_seconds,
       count(DISTINCT job_number) AS jobs, max(parted) AS last_met
FROM meetings
WHERE parted > met
GROUP BY ALL
