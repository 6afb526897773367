SELECT engineer, business_date, visits, shift_start, last_off_site, shift_end,
       on_site_hours, shift_hours, pay_month
FROM {shift_rollup with history_as_one_export as clean_visits}
