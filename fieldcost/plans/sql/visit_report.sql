SELECT c.batch_id,
       row_number() OVER (
           PARTITION BY c.batch_id ORDER BY c.engineer NULLS LAST, c.job_travel NULLS LAST, row_id
       ) AS line_no,
       row_id, c.job_number, quote_number, customer_order_number, job_type, status, job_category,
       customer_name, site_name, c.engineer, c.job_travel, time_on_site, time_off_site, s.home_time,
       totals.business_date AS real_date, a.material_cost, a.material_sell, a.labour, a.total_sell,
       totals.on_site_hours, totals.shift_hours, totals.first_job_to_last_job_hours,
       shift.overhead_per_job, totals.day_basic_wage, totals.day_overtime_wage, totals.total_pay,
       totals.wage_pension_ni, totals.overhead, totals.total_cost, totals.part_cost,
       totals.part_sell, totals.parts_profit, totals.labour_turnover, totals.labour_profit,
       totals.labour_margin, totals.combined_margin, totals.total_profit, totals.bonus,
       row_cost, labour_profit_per_job, profit_per_job, s.business_date AS real_date_each_row,
       totals.shift_start AS shift_first_job_travel,
       totals.first_on_site AS shift_first_time_on_site,
       totals.last_off_site AS shift_last_time_off_site, totals.shift_end AS shift_home_time,
       shift.pay_month, parts_profit_per_job, r.role, engineer_recall, r.shift_type
FROM {clean_visits} c
JOIN {assign_shifts} s USING (row_id)
JOIN {allocate_job_value} a USING (row_id)
JOIN {assign_roles} r USING (row_id)
JOIN {attribute_recalls} USING (row_id)
JOIN {visit_profit} USING (row_id)
JOIN {shift_measures} shift ON shift.shift_id = s.shift_id
LEFT JOIN {shift_measures} totals ON totals.shift_id = row_id
