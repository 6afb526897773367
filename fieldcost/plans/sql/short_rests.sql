WITH following AS (
    SELECT shift_id, engineer, shift_start, lag(shift_id) OVER in_order AS previous_shift_id,
           lag(greatest(shift_end, last_off_site)) OVER in_order AS previous_finish
    FROM {shift_rollup with history_as_one_export as clean_visits}
    WHERE engineer IS NOT NULL AND shift_start IS NOT NULL
    WINDOW in_order AS (PARTITION BY engineer ORDER BY shift_start, shift_id)
)
SELECT *, date_diff('second', previous_finish, shift_start) AS rest_seconds
FROM following
WHERE rest_seconds < 8 * 3600
