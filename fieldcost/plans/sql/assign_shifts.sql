WITH gaps AS (
    SELECT *,
           CASE WHEN engineer IS NOT NULL
                THEN date_diff('second', lag(time_off_site) OVER timeline, job_travel) END AS rested,
           CASE WHEN engineer IS NOT NULL
                THEN date_diff('second', time_off_site, lead(job_travel) OVER timeline) END AS rests
    FROM {clean_visits}
    WINDOW timeline AS (PARTITION BY batch_id, engineer ORDER BY job_travel NULLS LAST, row_id)
), dated AS (
    SELECT row_id, batch_id, engineer, job_travel,
           CASE WHEN home_time IS NULL AND rests > 8 * 3600 THEN time_off_site
                ELSE home_time END AS home_time,
           CASE WHEN hour(job_travel) < 7 AND rested < 8 * 3600 THEN job_travel::DATE - 1
                ELSE job_travel::DATE END AS business_date,
           coalesce(date_diff('second', time_on_site, time_off_site), 0) AS on_site_seconds
    FROM gaps
)
SELECT *, first_value(row_id) OVER (
              PARTITION BY batch_id, engineer, business_date
              ORDER BY job_travel DESC NULLS FIRST, row_id DESC
          ) AS shift_id
FROM dated
