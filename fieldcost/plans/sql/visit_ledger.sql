SELECT row_id, s.shift_id, h.job_number, family, job_type, job_category, customer_name, site_name,
       h.engineer, assisting, time_on_site, time_off_site, s.business_date, pay_month,
       on_site_seconds, a.material_cost, a.material_sell, labour,
       round(coalesce(labour + a.material_sell, 0) * 100) / 100 AS revenue,
       row_cost, profit_per_job, engineer_recall
FROM {merge_visit_history} h
JOIN {assign_shifts with history_as_one_export as clean_visits} s USING (row_id)
JOIN {assign_roles with history_as_one_export as clean_visits} USING (row_id)
JOIN {allocate_job_value with history_as_one_export as clean_visits} a USING (row_id)
JOIN {visit_profit with history_as_one_export as clean_visits} USING (row_id)
JOIN {attribute_recalls with history_as_one_export as clean_visits} USING (row_id)
JOIN {shift_rollup with history_as_one_export as clean_visits} r ON r.shift_id = s.shift_id
