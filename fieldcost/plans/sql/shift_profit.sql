WITH turnover AS (
    SELECT shift_id, coalesce(sum((material_cost * 100)::HUGEINT), 0) AS bought,
           coalesce(sum((material_sell * 100)::HUGEINT), 0) AS sold,
           coalesce(sum((labour * 100)::HUGEINT), 0) AS worked
    FROM {assign_shifts} JOIN {allocate_job_value} USING (row_id)
    GROUP BY shift_id
), pence AS (
    SELECT w.*, bought, sold, worked, worked + sold AS revenue,
           (wage_pension_ni * 100)::HUGEINT AS wages, wages + (overhead * 100)::HUGEINT AS spent,
           10000 * (worked - wages - flat_charge) AS on_labour,
           on_labour + 10000 * (sold - bought) AS on_all
    FROM turnover
    JOIN {shift_wages} w USING (shift_id)
    JOIN {shift_overhead} USING (shift_id)
    JOIN {overhead_charges} USING (shift_id)
)
SELECT shift_id, batch_id, engineer, business_date, bought / 100 AS part_cost,
       sold / 100 AS part_sell, (sold - bought) / 100 AS parts_profit,
       worked / 100 AS labour_turnover, spent / 100 AS total_cost,
       (worked - spent) / 100 AS labour_profit, (revenue - spent - bought) / 100 AS total_profit,
       if(worked = 0, 0, half_even(on_labour, worked)) / 100 AS labour_margin,
       if(revenue = 0, 0, half_even(on_all, revenue)) / 100 AS combined_margin
FROM pence
