WITH led AS (
    SELECT engineer, count(DISTINCT job_number) AS jobs_led
    FROM {visit_ledger}
    WHERE NOT assisting AND engineer IS NOT NULL
    GROUP BY engineer
)
SELECT led.engineer, jobs_led, count(DISTINCT job_number) AS recalls,
       count(*) FILTER (blamed.engineer = led.engineer) AS self_attended,
       coalesce(sum(round((row_cost + coalesce(material_cost, 0)) * 100)), 0) / 100 AS recall_cost,
       recalls / nullif(jobs_led, 0) AS recall_rate
FROM led LEFT JOIN {visit_ledger} blamed ON engineer_recall = led.engineer
GROUP BY led.engineer, jobs_led
