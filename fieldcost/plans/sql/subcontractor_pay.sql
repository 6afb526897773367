SELECT shift_id, batch_id, engineer, business_date, pay_month,
       (on_site_hours * 3600)::BIGINT AS on_site_seconds,
       (greatest(on_site_seconds - 3600, 0) + 899) // 900 AS extra_quarters,
       if(on_site_seconds > 0, 90 + 15 * extra_quarters, 0)::DOUBLE AS pay
FROM {shift_rollup} JOIN {load_policy} ON worker = engineer
WHERE is_subcontractor
