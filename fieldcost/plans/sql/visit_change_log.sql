WITH compared AS (
    SELECT *, row_number() OVER arrivals = 1 AS is_first, concat_ws(',',
        if(status IS DISTINCT FROM lag(status) OVER arrivals, 'status', NULL),
        if(job_travel IS DISTINCT FROM lag(job_travel) OVER arrivals, 'job_travel', NULL),
        if(time_off_site IS DISTINCT FROM lag(time_off_site) OVER arrivals, 'time_off_site', NULL),
        if(home_time IS DISTINCT FROM lag(home_time) OVER arrivals, 'home_time', NULL),
        if(material_cost IS DISTINCT FROM lag(material_cost) OVER arrivals, 'material_cost', NULL),
        if(material_sell IS DISTINCT FROM lag(material_sell) OVER arrivals, 'material_sell', NULL),
        if(total_sell IS DISTINCT FROM lag(total_sell) OVER arrivals, 'total_sell', NULL)
    ) AS differences
    FROM {visit_updates}
    WINDOW arrivals AS (PARTITION BY job_number, engineer, time_on_site ORDER BY received_at, row_id)
)
SELECT row_id, job_number, engineer, time_on_site, (row_number() OVER arrivals)::INT AS version_no,
       received_at AS valid_from, lead(received_at) OVER arrivals AS valid_to,
       if(is_first, '', differences) AS changed,
       status, job_travel, time_off_site, home_time, material_cost, material_sell, total_sell
FROM compared
WHERE is_first OR differences <> ''
WINDOW arrivals AS (PARTITION BY job_number, engineer, time_on_site ORDER BY received_at, row_id)
