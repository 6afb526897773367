WITH fittings AS (
    SELECT job_id, site, part_number, visit_start, string_split(job_id, '/')[1] AS family,
           sum(quantity)::BIGINT AS quantity, max(part_cost) AS unit_cost
    FROM {merge_part_history}
    WHERE job_id IS NOT NULL AND site IS NOT NULL AND part_number IS NOT NULL
      AND visit_start IS NOT NULL
    GROUP BY ALL
)
SELECT f.job_id, f.site, f.part_number, f.visit_start AS refitted_at, o.job_id AS original_job_id,
       o.visit_start AS fitted_at, (f.visit_start::DATE - o.visit_start::DATE)::INT AS days_in_service,
       least(f.quantity, o.quantity) AS units, units * round(o.unit_cost * 100) / 100 AS claim_value
FROM fittings f JOIN fittings o
  ON o.family = f.family AND o.site = f.site AND o.part_number = f.part_number
 AND o.job_id <> f.job_id AND o.visit_start < f.visit_start
WHERE f.job_id IN (SELECT job_number FROM {merge_visit_history} WHERE job_type = 'RECALL')
QUALIFY 1 = row_number() OVER (
    PARTITION BY f.job_id, f.site, f.part_number, f.visit_start ORDER BY o.visit_start DESC, o.job_id
)
