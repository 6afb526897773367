WITH worked AS (
    SELECT engineer, date_trunc('week', business_date)::DATE AS week_start, count(*) AS shifts,
           sum(round(shift_hours * 100)) AS hundredths
    FROM {shift_rollup with history_as_one_export as clean_visits}
    WHERE engineer IS NOT NULL AND business_date IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT engineer,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM worked
    GROUP BY engineer
)
SELECT engineer, week_start, coalesce(shifts, 0) AS shifts, coalesce(hundredths, 0) / 100 AS week_hours,
       coalesce(sum(hundredths) OVER recent, 0) / 400 AS average_hours,
       (count(*) FILTER (hundredths > 4500) OVER recent)::INT AS long_weeks
FROM weeks LEFT JOIN worked USING (engineer, week_start)
WINDOW recent AS (PARTITION BY engineer ORDER BY week_start ROWS 3 PRECEDING)
