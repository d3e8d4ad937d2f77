SELECT * EXCLUDE (event_minutes, wait_minutes),
       event_minutes / 60 AS time_from_install_to_last_usage,
       wait_minutes / 60 AS time_from_install_to_subscribe
FROM timed_events
WHERE event_minutes BETWEEN 0 AND 1440 AND (wait_minutes IS NULL OR wait_minutes > 1440)
