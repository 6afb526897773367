WITH travel AS (
    SELECT shift_id, sum(greatest(date_diff('second', h.job_travel, time_on_site), 0)) AS seconds
    FROM {merge_visit_history} h
    JOIN {assign_shifts with history_as_one_export as clean_visits} USING (row_id)
    GROUP BY shift_id
), totals AS (
    SELECT engineer, pay_month, sum(round(on_site_hours * 3600)) AS on_site, sum(seconds) AS travel,
           sum(greatest(date_diff('second', last_off_site, shift_end), 0)) AS home_drive,
           sum(round((basic_hours + overtime_hours + drive_hours) * 3600)) AS paid
    FROM {shift_ledger} JOIN travel USING (shift_id)
    WHERE engineer IS NOT NULL AND pay_month IS NOT NULL
    GROUP BY ALL
)
SELECT engineer, pay_month, on_site / 3600 AS on_site_hours, travel / 3600 AS travel_hours,
       home_drive / 3600 AS home_drive_hours, paid / 3600 AS paid_hours,
       on_site / nullif(paid, 0) AS utilisation
FROM totals
