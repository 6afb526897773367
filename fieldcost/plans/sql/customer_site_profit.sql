WITH totals AS (
    SELECT CASE grouping(customer_name, site_name) WHEN 0 THEN 'site' WHEN 1 THEN 'customer'
                ELSE 'all' END AS grain,
           customer_name, site_name, count(*) AS visits, count(DISTINCT job_number) AS jobs,
           sum(round(revenue * 100)) / 100 AS revenue, sum(round(profit_per_job * 100)) / 100 AS profit
    FROM {visit_ledger}
    GROUP BY ROLLUP (customer_name, site_name)
    HAVING count(*) > 0
)
SELECT *, revenue / nullif(CASE grain
              WHEN 'site' THEN max(revenue) FILTER (grain = 'customer') OVER (PARTITION BY customer_name)
              WHEN 'customer' THEN max(revenue) FILTER (grain = 'all') OVER ()
          END, 0) AS revenue_share
FROM totals
