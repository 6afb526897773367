WITH grouped AS (
    SELECT raw.* EXCLUDE (row_id, received_at), on_site_seconds,
           min(raw.row_id) AS first_row_id, count(*) AS copies
    FROM visit_rows raw JOIN {assign_shifts} USING (row_id)
    GROUP BY ALL
)
SELECT first_row_id, batch_id, job_number, engineer, copies,
       (copies - 1) * on_site_seconds AS excess_seconds
FROM grouped
WHERE copies > 1
