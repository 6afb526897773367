WITH totals AS (
    SELECT concat_ws(',', if(grouping(pay_month) = 0, 'pay_month', NULL),
                     if(grouping(job_type) = 0, 'job_type', NULL),
                     if(grouping(job_category) = 0, 'job_category', NULL)) AS grouped_by,
           pay_month, job_type, job_category, count(*) AS visits,
           sum(on_site_seconds) / 3600 AS on_site_hours, sum(round(revenue * 100)) / 100 AS revenue,
           sum(round(profit_per_job * 100)) / 100 AS profit
    FROM {visit_ledger}
    GROUP BY CUBE (pay_month, job_type, job_category)
    HAVING count(*) > 0
)
SELECT *, if(revenue = 0, 0, 100 * profit / revenue) AS margin FROM totals
