WITH spread AS (
    SELECT shift_id, sum(round(row_cost * 100)) AS on_jobs FROM {visit_ledger} GROUP BY shift_id
), pence AS (
    SELECT *, round(total_cost * 100) AS spent, if(on_site_hours <= 0, spent, 0) AS idle
    FROM {shift_ledger} JOIN spread USING (shift_id)
)
SELECT pay_month, count(*) AS shifts, count(*) FILTER (on_site_hours <= 0) AS idle_shifts,
       sum(spent) / 100 AS shift_cost, sum(on_jobs) / 100 AS job_cost, sum(idle) / 100 AS idle_cost,
       sum(spent - on_jobs - idle) / 100 AS rounding
FROM pence
GROUP BY pay_month
