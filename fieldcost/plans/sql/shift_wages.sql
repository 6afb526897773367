WITH scaled AS (
    SELECT h.*, employer_basis_points, (hourly_rate * 1e8)::HUGEINT AS rate,
           rate * (basic_hours * 3600)::BIGINT AS basic,
           rate * ((overtime_hours * 3600)::BIGINT * if(regime = 'weekday', overtime_percent, 100)
                   + (drive_hours * 3600)::BIGINT * 100) AS overtime
    FROM {shift_paid_hours} h JOIN {rate_as_of} USING (shift_id), {pay_settings}
), pence AS (
    SELECT *, half_even(basic, 3600000000) AS basic_pence,
           half_even(overtime, 360000000000) AS overtime_pence,
           (103 * basic_pence + 100 * overtime_pence) * employer_basis_points AS employer
    FROM scaled
), overridden AS (
    SELECT pence.*, if(is_management OR is_special_overhead, 0, pay) AS flat
    FROM pence
    LEFT JOIN {subcontractor_pay} USING (shift_id)
    LEFT JOIN {load_policy} ON worker = pence.engineer
)
SELECT shift_id, batch_id, engineer, business_date,
       coalesce(flat, basic_pence / 100) AS day_basic_wage,
       if(flat IS NULL, overtime_pence / 100, 0) AS day_overtime_wage,
       coalesce(flat, (basic_pence + overtime_pence) / 100) AS total_pay,
       coalesce(flat, half_even(employer, 1000000) / 100) AS wage_pension_ni
FROM overridden
