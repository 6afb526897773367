-- Every measure of each shift in one row.
SELECT s.*, regime, basic_hours, overtime_hours, drive_hours, hourly_rate,
       day_basic_wage, day_overtime_wage, total_pay, wage_pension_ni, overhead, overhead_per_job,
       p.* EXCLUDE (shift_id, batch_id, engineer, business_date), bonus, role, shift_type
FROM {shift_rollup} s
JOIN {shift_paid_hours} USING (shift_id)
JOIN {rate_as_of} USING (shift_id)
JOIN {shift_wages} USING (shift_id)
JOIN {shift_overhead} USING (shift_id)
JOIN {shift_profit} p USING (shift_id)
JOIN {shift_bonus} USING (shift_id)
JOIN {assign_roles} ON row_id = shift_id
