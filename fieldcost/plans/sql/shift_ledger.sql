SELECT shift_id, engineer, business_date, pay_month, role, shift_type, regime, visits,
       shift_start, last_off_site, shift_end, on_site_hours, shift_hours,
       basic_hours, overtime_hours, drive_hours, day_basic_wage, day_overtime_wage, total_pay,
       wage_pension_ni, overhead, total_cost, labour_turnover, part_sell, total_profit,
       combined_margin, bonus
FROM {shift_measures with history_as_one_export as clean_visits}
