WITH judged AS (
    SELECT *, NOT cancelled AND NOT future AS is_kept,
           row_id IN (SELECT row_id FROM {quarantine_visits}) AS is_faulty
    FROM {typed_visits}
)
SELECT batch_id, count(*) AS total_lines, count(*) FILTER (j.cancelled) AS cancelled,
       count(*) FILTER (j.future AND NOT j.cancelled) AS future, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_faulty) AS faulty,
       count(*) FILTER (is_kept AND received_at::DATE - job_travel::DATE > 21) AS late,
       faulty / nullif(kept, 0) AS faulty_share,
       min(job_travel::DATE) FILTER (is_kept) AS first_day,
       max(job_travel::DATE) FILTER (is_kept) AS last_day
FROM judged j
GROUP BY batch_id
