SELECT engineer, pay_month, count(*) AS shifts,
       sum(round(s.on_site_hours * 3600)) / 3600 AS on_site_hours,
       sum(round(s.overtime_hours * 3600)) / 3600 AS overtime_hours,
       sum(round(day_basic_wage * 100)) / 100 AS basic_wage,
       sum(round(day_overtime_wage * 100)) / 100 AS overtime_wage,
       sum(round(s.total_pay * 100)) / 100 AS total_pay, sum(s.bonus)::BIGINT AS bonus,
       sum(round(s.total_pay * 100) + s.bonus * 100) / 100 AS gross_pay,
       sum(round(wage_pension_ni * 100)) / 100 AS employer_cost
FROM {shift_ledger} s
GROUP BY engineer, pay_month
