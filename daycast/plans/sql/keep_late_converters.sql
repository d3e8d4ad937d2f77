SELECT * EXCLUDE (event_minutes, wait_minutes), wait_minutes / 60 AS time_from_install_to_subscribe
FROM timed_events
WHERE wait_minutes > 1440
