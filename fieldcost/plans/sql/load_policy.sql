WITH merged AS (
    SELECT stripped(worker) AS worker,
           max(weekday_rate) FILTER (isfinite(weekday_rate)) AS weekday_rate,
           max(weekend_rate) FILTER (isfinite(weekend_rate)) AS weekend_rate,
           min(promoted_on) AS promoted_on,
           bool_or(is_assistant) AS is_assistant, bool_or(is_subcontractor) AS is_subcontractor,
           bool_or(is_ten_hour) AS is_ten_hour, bool_or(is_on_site_pay) AS is_on_site_pay,
           bool_or(is_special_overhead) AS is_special_overhead,
           bool_or(is_zero_overhead) AS is_zero_overhead,
           bool_or(is_management) AS is_management, bool_or(is_night) AS is_night,
           count(*) AS entries
    FROM workers
    GROUP BY 1
)
SELECT * EXCLUDE (entries),
       CASE WHEN is_management THEN 'Office'
            WHEN is_subcontractor OR is_special_overhead THEN 'Sub Contractors'
            WHEN is_assistant AND NOT is_on_site_pay THEN 'Assistant'
            WHEN weekday_rate IS NOT NULL THEN 'Engineer'
            ELSE 'Unknown' END AS base_role,
       entries
FROM merged
WHERE worker <> ''
