WITH scaled AS (
    SELECT s.*, (total_cost * 100)::HUGEINT * on_site_seconds AS dividend,
           sum(on_site_seconds) OVER (PARTITION BY shift_id) AS seconds
    FROM {assign_shifts} s JOIN {shift_profit} USING (shift_id)
), pence AS (
    SELECT scaled.*, if(seconds > 0, half_even(dividend, seconds), 0) AS spent,
           (coalesce(labour, 0) * 100)::HUGEINT - spent AS on_labour,
           (coalesce(material_sell - material_cost, 0) * 100)::HUGEINT AS on_parts
    FROM scaled JOIN {allocate_job_value} USING (row_id)
)
SELECT row_id, batch_id, shift_id, spent / 100 AS row_cost, on_labour / 100 AS labour_profit_per_job,
       on_parts / 100 AS parts_profit_per_job, (on_labour + on_parts) / 100 AS profit_per_job
FROM pence
