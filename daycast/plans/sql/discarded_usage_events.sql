SELECT * EXCLUDE (event_minutes, wait_minutes),
       event_minutes / 60 AS time_from_install_to_last_usage,
       wait_minutes / 60 AS time_from_install_to_subscribe,
       CASE WHEN event_minutes IS NULL OR event_minutes > 1440 THEN 'within_first_day'
            WHEN wait_minutes <= 1440 THEN 'no_early_subscription'
            ELSE 'after_install' END AS rule_name
FROM timed_events ANTI JOIN clean_usage_events USING (row_id)
