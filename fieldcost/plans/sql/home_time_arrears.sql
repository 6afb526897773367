SELECT shift_id, s.engineer, s.business_date, pay_month, shift_start, last_off_site,
       owed.total_pay AS owed_pay, owed.wage_pension_ni AS employer_cost
FROM {shift_ledger} s
JOIN {shift_wages with shifts_ended_on_leaving as shift_rollup} owed USING (shift_id)
WHERE s.total_pay = 0 AND owed.total_pay > 0
