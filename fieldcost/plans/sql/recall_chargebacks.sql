WITH traced AS (
    SELECT v.*, last_value(if(NOT assisting AND v.engineer IS NOT NULL, shift_id, NULL) IGNORE NULLS)
        OVER (
            PARTITION BY v.family
            ORDER BY family_seq, v.engineer NULLS LAST, job_travel NULLS LAST, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS cause
    FROM {visit_ledger} v
    JOIN {merge_visit_history} USING (row_id)
    JOIN {attribute_recalls with history_as_one_export as clean_visits} USING (row_id)
), moves AS (
    SELECT shift_id AS attended, cause, -(profit_per_job * 100)::HUGEINT AS loss
    FROM traced
    WHERE engineer_recall IS NOT NULL AND profit_per_job < 0 AND cause <> shift_id
), moved AS (
    SELECT s.*, exempt,
           (SELECT coalesce(sum(loss), 0) FROM moves WHERE attended = s.shift_id) AS given,
           (SELECT coalesce(sum(loss), 0) FROM moves WHERE cause = s.shift_id) AS taken
    FROM {shift_ledger} s
    JOIN {shift_bonus with history_as_one_export as clean_visits} USING (shift_id)
), restated AS (
    SELECT *, (total_profit * 100)::HUGEINT + given - taken AS kept, 10000 * kept AS scaled,
           (labour_turnover * 100)::HUGEINT + (part_sell * 100)::HUGEINT AS sold,
           if(sold = 0, 0, half_even(scaled, sold)) / 100 AS margin
    FROM moved
    WHERE given > 0 OR taken > 0
)
SELECT shift_id, engineer, pay_month, total_profit, given / 100 AS relieved, taken / 100 AS charged,
       kept / 100 AS adjusted_profit, bonus,
       CASE WHEN exempt THEN 0 WHEN margin <= 0 THEN -20 WHEN margin < 25 THEN 0
            WHEN margin < 35 THEN 20 WHEN margin < 50 THEN 50 ELSE 100 END AS adjusted_bonus
FROM restated
