WITH visits AS (
    SELECT v.*, quote_number, v.job_type = 'QUOTED' AS is_work
    FROM {visit_ledger} v JOIN {merge_visit_history} USING (row_id)
    WHERE v.job_type IS NOT NULL AND regexp_matches(quote_number, '[0-9]')
), firsts AS (
    SELECT * FROM visits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY quote_number, is_work ORDER BY assisting, time_on_site NULLS LAST, row_id
    )
), work AS (
    SELECT quote_number, min(time_on_site) AS started_at, sum(round(revenue * 100)) AS sold,
           sum(round(profit_per_job * 100)) AS earned
    FROM visits WHERE is_work GROUP BY quote_number
)
SELECT quote_number, if(o.row_id IS NULL, w.customer_name, o.customer_name) AS customer_name,
       o.job_number AS origin_job, o.engineer AS raised_by, o.time_on_site AS raised_at, started_at,
       CASE WHEN o.row_id IS NULL THEN 'direct' WHEN w.row_id IS NULL THEN 'open'
            ELSE 'won' END AS outcome,
       (if(outcome = 'open', (SELECT max(received_at) FROM visit_rows), started_at)::DATE
            - raised_at::DATE)::INTEGER AS days_waited,
       coalesce(sold, 0) / 100 AS revenue, coalesce(earned, 0) / 100 AS profit
FROM (SELECT * FROM firsts WHERE NOT is_work) o
FULL JOIN (SELECT * FROM firsts JOIN work USING (quote_number) WHERE is_work) w USING (quote_number)
