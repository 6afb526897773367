SELECT shift_id, engineer, business_date, pay_month, on_site_hours,
       CASE WHEN engineer IS NULL THEN 'no_engineer' WHEN hourly_rate = 0 THEN 'no_rate'
            WHEN shift_end IS NULL THEN 'no_home_time'
            WHEN shift_end <= shift_start THEN 'home_before_start' ELSE 'other' END AS reason
FROM {shift_measures with history_as_one_export as clean_visits}
LEFT JOIN {load_policy} ON worker = engineer
WHERE on_site_hours > 0 AND total_pay = 0 AND (is_management OR is_special_overhead) IS NOT TRUE
