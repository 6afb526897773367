WITH visits AS (
    SELECT job_number, max(coalesce(material_cost, 0))::DECIMAL(28, 8) AS charged
    FROM {merge_visit_history}
    WHERE job_number IS NOT NULL
    GROUP BY job_number
), parts AS (
    SELECT job_id AS job_number, sum(quantity * part_cost::DECIMAL(18, 2))::DECIMAL(28, 8) AS fitted
    FROM {merge_part_history}
    WHERE job_id IS NOT NULL
    GROUP BY job_id
)
SELECT job_number, charged::DOUBLE AS visit_cost, fitted::DOUBLE AS parts_cost,
       (coalesce(charged, 0) - coalesce(fitted, 0))::DOUBLE AS gap,
       CASE WHEN charged IS NULL THEN 'no_visits' WHEN fitted IS NULL THEN 'no_parts'
            WHEN charged = fitted THEN 'agree' ELSE 'differ' END AS verdict
FROM visits FULL JOIN parts USING (job_number)
WHERE charged <> 0 OR fitted IS NOT NULL
