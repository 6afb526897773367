WITH shifts AS (
    SELECT shift_id, s.batch_id, s.engineer, business_date, count(*) AS visits,
           min(s.job_travel) AS shift_start, min(time_on_site) AS first_on_site,
           max(time_off_site) AS last_off_site, max(s.home_time) AS shift_end,
           sum(on_site_seconds) / 3600 AS on_site_hours,
           bool_and((upper(stripped(job_type)) = 'OFFICE VISIT') IS TRUE) AS office_only
    FROM {assign_shifts} s JOIN {clean_visits} USING (row_id)
    GROUP BY ALL
), spans AS (
    SELECT *, greatest(date_diff('second', shift_start, shift_end), 0) AS whole,
           coalesce(date_diff('second', first_on_site, last_off_site), 0) AS working
    FROM shifts
)
SELECT spans.* EXCLUDE (office_only, whole, working),
       half_even(whole, 36) / 100 AS shift_hours,
       half_even(working, 36) / 100 AS first_job_to_last_job_hours,
       pay_month, office_only
FROM spans LEFT JOIN {pay_months} ON calendar_date = shift_start::DATE
