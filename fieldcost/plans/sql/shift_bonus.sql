SELECT shift_id, p.batch_id, p.engineer, p.business_date, combined_margin,
       (is_on_site_pay OR is_management OR office_only) IS TRUE AS exempt,
       CASE WHEN exempt THEN 0 WHEN combined_margin <= 0 THEN -20 WHEN combined_margin < 25 THEN 0
            WHEN combined_margin < 35 THEN 20 WHEN combined_margin < 50 THEN 50 ELSE 100 END AS bonus
FROM {shift_profit} p
JOIN {shift_rollup} USING (shift_id)
LEFT JOIN {load_policy} ON worker = p.engineer
