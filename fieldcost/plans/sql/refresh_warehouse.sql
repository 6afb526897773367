SELECT pay_month, count(*) AS shifts, sum(visits)::BIGINT AS visits,
       sum(total_pay::DECIMAL(18, 2))::DOUBLE AS total_pay,
       sum(total_profit::DECIMAL(18, 2))::DOUBLE AS total_profit
FROM {shift_ledger}
GROUP BY pay_month
