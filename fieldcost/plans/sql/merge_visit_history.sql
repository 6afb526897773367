SELECT *
FROM {visit_updates}
QUALIFY upper(status) IS DISTINCT FROM 'CANCELLED' AND 1 = row_number() OVER (
    PARTITION BY job_number, engineer, time_on_site ORDER BY received_at DESC, row_id DESC
)
