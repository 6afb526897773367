SELECT * EXCLUDE (received_at, own_travel, cancelled, future)
FROM {typed_visits}
WHERE NOT cancelled AND NOT future
