WITH results AS (
    SELECT pay_month, engineer, shift_type, count(*) AS shifts,
           sum(round((labour_turnover + part_sell) * 100)) / 100 AS turnover,
           sum(round(total_profit * 100)) / 100 AS total_profit, sum(bonus)::BIGINT AS bonus
    FROM {shift_ledger}
    WHERE role = 'Engineer' AND pay_month IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT * EXCLUDE (bonus), if(turnover = 0, 0, 100 * total_profit / turnover) AS margin, bonus,
           rank() OVER (PARTITION BY pay_month, shift_type ORDER BY total_profit DESC) AS profit_rank
    FROM results
)
SELECT r.*, earlier.profit_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.engineer = r.engineer
    AND earlier.pay_month = strftime((r.pay_month || '-01')::DATE - 1, '%Y-%m')
