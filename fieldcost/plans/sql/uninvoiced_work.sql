WITH chargeable AS (
    SELECT *, if(job_type = 'PPM' AND coalesce(total_sell, 0) = 0, job_ref_1, total_sell) AS price,
           max(received_at) OVER ()::DATE AS today
    FROM {merge_visit_history}
    WHERE job_number IS NOT NULL AND coalesce(job_type, '') NOT IN ('RECALL', 'OFFICE VISIT')
), waiting AS (
    SELECT min(customer_name) AS customer_name, (max(coalesce(price, 0)) * 1e8)::HUGEINT AS scaled,
           max(time_off_site)::DATE AS finished_on, today - finished_on AS waited
    FROM chargeable
    GROUP BY job_number, today
    HAVING count(*) = count(*) FILTER (upper(status) = 'COMPLETED')
)
SELECT customer_name,
       CASE WHEN waited >= 90 THEN 90 WHEN waited >= 60 THEN 60 WHEN waited >= 30 THEN 30
            WHEN waited >= 0 THEN 0 END::BIGINT AS waited_days,
       count(*) AS jobs, sum(half_even(scaled, 1000000)) / 100 AS value,
       min(finished_on) AS oldest_finish
FROM waiting
GROUP BY ALL
