WITH daily AS (
    SELECT part_number, visit_start::DATE AS changed_on, part_cost AS new_cost
    FROM {merge_part_history}
    WHERE part_number IS NOT NULL AND visit_start IS NOT NULL AND part_cost > 0
    GROUP BY part_number, changed_on, part_cost
    QUALIFY row_number() OVER (
        PARTITION BY part_number, changed_on ORDER BY count(*) DESC, part_cost
    ) = 1
), compared AS (
    SELECT part_number, changed_on, lag(changed_on) OVER by_day AS previous_day,
           lag(new_cost) OVER by_day AS previous_cost, new_cost
    FROM daily
    WINDOW by_day AS (PARTITION BY part_number ORDER BY changed_on)
)
SELECT *, 100 * round((new_cost - previous_cost) * 100) / round(previous_cost * 100) AS change_pct
FROM compared
WHERE new_cost <> previous_cost
