-- What each shift would bear, in pence, if it were not office-only: flat, and for the hourly figure.
WITH charged AS (
    SELECT *, CASE WHEN is_zero_overhead OR is_management THEN 0 WHEN is_special_overhead THEN 60000
                   ELSE (SELECT overhead_pence FROM {pay_settings}) END::BIGINT AS charge
    FROM {shift_rollup} LEFT JOIN {load_policy} ON worker = engineer
)
SELECT shift_id,
       if(is_assistant AND (business_date >= promoted_on) IS NOT TRUE, 0, charge) AS flat_charge,
       if(is_assistant AND (shift_start::DATE >= promoted_on) IS NOT TRUE, 0, charge) AS hourly_charge
FROM charged
