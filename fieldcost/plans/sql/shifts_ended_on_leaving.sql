-- The firm's shifts without a home time, as if each had ended on leaving its last site.
SELECT * REPLACE (last_off_site AS shift_end)
FROM {shift_rollup with history_as_one_export as clean_visits} s
WHERE s.shift_end IS NULL
