SELECT actual.engineer, actual.pay_month,
       count(*) FILTER (actual.total_pay <> base.total_pay) AS changed_shifts,
       sum(round(actual.total_pay * 100)) / 100 AS actual_pay,
       sum(round(base.total_pay * 100)) / 100 AS base_pay,
       sum(round((actual.total_pay - base.total_pay) * 100)) / 100 AS extra_pay,
       sum(round((actual.wage_pension_ni - base.wage_pension_ni) * 100)) / 100 AS extra_employer_cost
FROM {shift_ledger} actual
JOIN {shift_ledger with no_rate_changes as rate_changes} base USING (shift_id)
GROUP BY ALL
HAVING changed_shifts > 0
