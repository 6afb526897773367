SELECT batch_id, engineer,
       greatest(job_travel, time_on_site, time_off_site, home_time)::DATE AS booked_day,
       count(*) AS visits, count(DISTINCT nullif(stripped(job_number), '')) AS jobs,
       sum(greatest(date_diff('second', time_on_site, time_off_site), 0)) / 3600 AS booked_hours,
       booked_hours > 9 AS overbooked
FROM {typed_visits}
WHERE future AND NOT cancelled
GROUP BY batch_id, engineer, booked_day
