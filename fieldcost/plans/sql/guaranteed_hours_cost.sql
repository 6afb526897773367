WITH topped_up AS (
    SELECT *, CASE regime
                  WHEN 'weekday' THEN basic_hours * 3600
                      - greatest(date_diff('second', shift_start, shift_end), 0)
                  WHEN 'on_site' THEN (basic_hours - greatest(on_site_hours, 0)) * 3600
                  WHEN 'weekend' THEN (overtime_hours - greatest(on_site_hours, 0)) * 3600
              END::BIGINT AS seconds,
           (hourly_rate * 1e8)::HUGEINT * seconds AS wage
    FROM {shift_measures with history_as_one_export as clean_visits}
)
SELECT engineer, pay_month, regime, count(*) AS short_shifts, sum(seconds) / 3600 AS top_up_hours,
       sum(half_even(wage, 3600000000)) / 100 AS top_up_pay
FROM topped_up LEFT JOIN {load_policy} ON worker = engineer
WHERE seconds > 0 AND (is_management OR is_special_overhead) IS NOT TRUE
GROUP BY engineer, pay_month, regime
