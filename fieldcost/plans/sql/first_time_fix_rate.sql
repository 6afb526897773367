WITH visits AS (
    SELECT *, string_split(job_number, '/')[1] AS call_out,
           if(time_off_site > time_on_site AND time_off_site <= time_on_site + INTERVAL 16 HOUR,
              time_off_site, time_on_site::DATE + INTERVAL 1 DAY) AS left_at
    FROM {merge_visit_history}
    WHERE job_number IS NOT NULL AND time_on_site IS NOT NULL
), arrivals AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM visits earlier
        WHERE earlier.call_out = v.call_out AND earlier.left_at > v.time_on_site
          AND (earlier.time_on_site, earlier.row_id) < (v.time_on_site, v.row_id)
    ) AS finds_nobody
    FROM visits v
), firsts AS (
    SELECT *, bool_or(job_type IS NOT DISTINCT FROM 'RECALL') OVER family AS has_recall,
           count(*) FILTER (finds_nobody) OVER family > 1 AS has_return
    FROM arrivals
    WINDOW family AS (PARTITION BY call_out)
    QUALIFY row_number() OVER (family ORDER BY time_on_site, row_id) = 1
)
SELECT job_category, strftime(time_on_site, '%Y-%m') AS month, count(*) AS call_outs,
       count(*) FILTER (has_recall) AS recalled,
       count(*) FILTER (has_return AND NOT has_recall) AS revisited,
       count(*) FILTER (NOT has_return AND NOT has_recall) / count(*) AS fix_rate
FROM firsts
WHERE job_type IN ('REACTIVE', 'EMERGENCY')
GROUP BY job_category, month
