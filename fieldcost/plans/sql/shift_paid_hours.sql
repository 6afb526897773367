WITH spans AS (
    SELECT *, greatest(date_diff('second', shift_start, shift_end), 0) AS total,
           greatest(date_diff('second', shift_start, last_off_site), 0) AS worked,
           greatest(date_diff('second', last_off_site, shift_end), 0) AS drive,
           CASE WHEN is_subcontractor THEN 'subcontractor' WHEN is_on_site_pay THEN 'on_site'
                WHEN isodow(shift_start) > 5 THEN 'weekend' ELSE 'weekday' END AS regime
    FROM {shift_rollup} LEFT JOIN {load_policy} ON worker = engineer
)
SELECT shift_id, batch_id, engineer, business_date, regime,
       CASE WHEN regime = 'on_site' THEN greatest(on_site_hours, 7)
            WHEN regime = 'weekday' AND total > 0 THEN if(is_ten_hour, 10, 9)
            ELSE 0 END AS basic_hours,
       CASE WHEN regime = 'weekend'
            THEN greatest(on_site_hours, (SELECT weekend_hours FROM {pay_settings}))
            WHEN regime = 'weekday' AND total > 9 * 3600 THEN greatest(worked - 9 * 3600, 0) / 3600
            ELSE 0 END AS overtime_hours,
       CASE WHEN regime = 'weekday' AND total > 9 * 3600 THEN least(drive, total - 9 * 3600) / 3600
            ELSE 0 END AS drive_hours
FROM spans
