SELECT present.pay_month, count(*) AS shifts,
       sum(round(present.total_pay * 100)) / 100 AS pay_now,
       sum(round(proposed.total_pay * 100)) / 100 AS pay_proposed,
       sum(round(present.total_profit * 100)) / 100 AS profit_now,
       sum(round(proposed.total_profit * 100)) / 100 AS profit_proposed,
       sum(present.bonus)::BIGINT AS bonus_now, sum(proposed.bonus)::BIGINT AS bonus_proposed,
       count(*) FILTER (present.bonus <> proposed.bonus) AS bonus_changes
FROM {shift_ledger} present
JOIN {shift_ledger with proposed_pay_settings as pay_settings} proposed USING (shift_id)
GROUP BY ALL
