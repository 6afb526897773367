WITH lines AS (
    SELECT * REPLACE (stripped(job_number) AS job_number, nullif(stripped(status), '') AS status)
    FROM {typed_visits}
)
SELECT job_number, row_id, status, engineer, min(received_at) OVER job AS first_seen,
       received_at AS last_seen, count(*) OVER job AS total_lines
FROM lines
WHERE job_number <> ''
WINDOW job AS (PARTITION BY job_number)
QUALIFY row_number() OVER (
    PARTITION BY job_number ORDER BY received_at DESC, time_on_site DESC NULLS LAST, row_id DESC
) = 1
