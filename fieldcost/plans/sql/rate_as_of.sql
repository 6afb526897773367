SELECT shift_id, batch_id, engineer, business_date, (isodow(shift_start) > 5) IS TRUE AS weekend,
       coalesce(CASE WHEN weekend THEN weekend_rate ELSE weekday_rate END, 0) AS hourly_rate,
       valid_from AS rate_from
FROM {shift_rollup}
LEFT JOIN {rate_periods} ON worker = engineer AND (period_no = 0 OR valid_from <= shift_start::DATE)
QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY period_no DESC) = 1
