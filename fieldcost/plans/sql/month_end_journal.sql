WITH shifts AS (
    SELECT role, strftime(shift_start, '%Y-%m') AS month, pay_month,
           round(labour_turnover * 100) + round(part_sell * 100) AS sold, bought,
           round(overhead * 100) AS absorbed, round(wage_pension_ni * 100) + 100 * bonus AS paid
    FROM {shift_ledger} JOIN (
        SELECT shift_id, coalesce(sum(round(material_cost * 100)), 0) AS bought
        FROM {visit_ledger} GROUP BY shift_id
    ) USING (shift_id)
), entries(period, role, entry, amount, debited, credited) AS (
    SELECT month, role, 'sales', sold, 'receivables', 'revenue' FROM shifts
    UNION ALL SELECT month, role, 'materials', bought, 'material_cost', 'stock' FROM shifts
    UNION ALL SELECT month, role, 'overhead', absorbed, 'overhead_cost', 'overhead_absorbed' FROM shifts
    UNION ALL SELECT pay_month, role, 'payroll', paid, 'staff_cost', 'payables' FROM shifts
    UNION ALL SELECT month, role, 'accrual', paid, 'staff_cost', 'accruals' FROM shifts
              WHERE pay_month <> month
    UNION ALL SELECT pay_month, role, 'reversal', paid, 'accruals', 'staff_cost' FROM shifts
              WHERE pay_month <> month
), sides AS (
    SELECT *, debited AS account, amount AS net FROM entries
    UNION ALL SELECT *, credited, -amount FROM entries
)
SELECT period, role, entry, account,
       greatest(sum(net), 0) / 100 AS debit, greatest(-sum(net), 0) / 100 AS credit
FROM sides
GROUP BY period, role, entry, account
HAVING sum(net) <> 0
