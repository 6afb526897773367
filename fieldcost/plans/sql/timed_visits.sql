-- The current visits that left after they arrived.
SELECT *, date_diff('second', time_on_site, time_off_site) AS on_site_seconds
FROM {merge_visit_history}
WHERE time_off_site > time_on_site
