WITH changes AS (
    SELECT * REPLACE (stripped(worker) AS worker) FROM {rate_changes}
), names AS (
    SELECT worker FROM {load_policy} UNION SELECT worker FROM changes WHERE worker <> ''
), periods AS (
    SELECT worker, NULL::DATE AS valid_from, weekday_rate, weekend_rate
    FROM names LEFT JOIN {load_policy} USING (worker)
    UNION ALL
    SELECT worker, effective_on, weekday_rate, weekend_rate
    FROM changes
    WHERE worker <> ''
    QUALIFY change_id = max(change_id) OVER (PARTITION BY worker, effective_on)
)
SELECT worker, (row_number() OVER in_order - 1)::INT AS period_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       CASE WHEN isfinite(p.weekday_rate) THEN p.weekday_rate ELSE 0 END AS weekday_rate,
       CASE WHEN isfinite(p.weekend_rate) THEN p.weekend_rate
            WHEN isfinite(p.weekday_rate) THEN p.weekday_rate ELSE 0 END AS weekend_rate
FROM periods p
WINDOW in_order AS (PARTITION BY worker ORDER BY valid_from NULLS FIRST)
