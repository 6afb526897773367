SELECT engineer, pay_month, coalesce(paid.shifts, 0) AS paid_shifts,
       coalesce(latest.shifts, 0) AS final_shifts, coalesce(paid.gross_pay, 0) AS paid_gross,
       coalesce(latest.gross_pay, 0) AS final_gross,
       round((final_gross - paid_gross) * 100) / 100 AS adjustment
FROM {monthly_payroll with lines_before_pay_run as visit_rows} paid
FULL JOIN {monthly_payroll} latest USING (engineer, pay_month)
WHERE engineer IS NOT NULL AND pay_month <= '2025-12' AND adjustment <> 0
