WITH bookings AS (
    SELECT row_id, received_at, engineer, time_on_site AS booked_at,
           nullif(stripped(job_number), '') AS job, nullif(stripped(site_name), '') AS site
    FROM {typed_visits}
    WHERE time_on_site::DATE > received_at::DATE AND job IS NOT NULL
    QUALIFY NOT cancelled AND 1 = row_number() OVER (
        PARTITION BY job, engineer, time_on_site ORDER BY received_at DESC, row_id DESC
    )
)
SELECT b.row_id, b.job AS job_number, b.engineer, booked_at, v.row_id AS visit_row_id,
       v.engineer AS attended_by, date_diff('second', booked_at, v.time_on_site) AS delay_seconds,
       CASE WHEN v.time_on_site::DATE = booked_at::DATE THEN 'kept'
            WHEN v.row_id IS NOT NULL THEN 'moved'
            WHEN booked_at::DATE < (SELECT max(received_at)::DATE FROM {visit_rows}) THEN 'unattended'
            ELSE 'pending' END AS outcome
FROM bookings b LEFT JOIN {merge_visit_history} v
  ON v.job_number = b.job AND v.site_name IS NOT DISTINCT FROM b.site
 AND v.time_on_site::DATE > b.received_at::DATE
QUALIFY 1 = row_number() OVER (
    PARTITION BY b.row_id
    ORDER BY abs(delay_seconds), v.engineer IS DISTINCT FROM b.engineer, v.row_id
)
