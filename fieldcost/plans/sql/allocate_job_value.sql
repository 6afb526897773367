WITH totals AS (
    SELECT row_id, c.batch_id, c.job_number, c.engineer, on_site_seconds, assisting,
           sum(on_site_seconds) OVER job AS job_seconds,
           sum(on_site_seconds) OVER (PARTITION BY c.batch_id, c.job_number, c.engineer) AS own_seconds,
           bool_or(NOT assisting) OVER job AS has_lead
    FROM {clean_visits} c JOIN {assign_shifts} USING (row_id) JOIN {assign_roles} USING (row_id)
    WINDOW job AS (PARTITION BY c.batch_id, c.job_number)
), counted AS (
    SELECT *, CASE WHEN job_number IS NULL OR job_seconds <= 0 THEN 0
                   WHEN engineer IS NULL THEN NULL
                   WHEN own_seconds <= 0 OR (assisting AND has_lead) THEN 0
                   ELSE on_site_seconds END AS part
    FROM totals
), shared AS (
    SELECT *, CASE WHEN has_lead AND sum(part) OVER job > 0 THEN sum(part) OVER job
                   ELSE greatest(job_seconds, 1) END AS whole
    FROM counted
    WINDOW job AS (PARTITION BY batch_id, job_number)
), scaled AS (
    SELECT s.*, whole * 1000000 AS divisor,
           (coalesce(material_cost, 0) * 1e8)::HUGEINT * part AS cost,
           (coalesce(material_sell, 0) * 1e8)::HUGEINT * part AS sell,
           (coalesce(labour, 0) * 1e8)::HUGEINT * part AS worked,
           (coalesce(total_sell, 0) * 1e8)::HUGEINT * part AS total
    FROM shared s JOIN {price_visits} USING (row_id)
)
SELECT row_id, batch_id, job_number, engineer, part / whole AS share,
       half_even(cost, divisor) / 100 AS material_cost,
       half_even(sell, divisor) / 100 AS material_sell,
       half_even(worked, divisor) / 100 AS labour,
       half_even(total, divisor) / 100 AS total_sell
FROM scaled
