WITH jobs AS (
    SELECT a.batch_id, job_number, count(*) AS visits,
           count(DISTINCT coalesce(p.total_sell, 0)) AS prices,
           max(coalesce(p.total_sell, 0)::DECIMAL(28, 8)) AS price,
           sum(coalesce(a.total_sell, 0)::DECIMAL(28, 8)) AS shared
    FROM {allocate_job_value} a JOIN {price_visits} p USING (row_id)
    WHERE job_number IS NOT NULL
    GROUP BY ALL
)
SELECT batch_id, job_number, visits, price::DOUBLE AS job_value, shared::DOUBLE AS allocated,
       (price - shared)::DOUBLE AS gap,
       CASE WHEN prices > 1 THEN 'prices_differ' WHEN price = shared THEN 'balanced'
            WHEN abs(price - shared) <= 0.005 * visits THEN 'rounding' WHEN shared = 0 THEN 'lost'
            ELSE 'distorted' END AS verdict
FROM jobs
