WITH jobs AS (
    SELECT job_number, count(*) AS visits, count(DISTINCT engineer) AS engineers,
           min(business_date) AS first_day, max(business_date) AS last_day,
           sum(on_site_seconds) / 3600 AS on_site_hours, sum(round(revenue * 100)) / 100 AS revenue,
           coalesce(sum(round(material_cost * 100)), 0) / 100 AS material_cost,
           sum(round(row_cost * 100)) / 100 AS staff_cost,
           sum(round(profit_per_job * 100)) / 100 AS profit
    FROM {visit_ledger}
    WHERE job_number IS NOT NULL
    GROUP BY job_number
)
SELECT *, if(revenue = 0, 0, 100 * profit / revenue) AS margin FROM jobs
