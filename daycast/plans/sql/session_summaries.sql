-- Each session's number of actions and the duration of its first timed event.
SELECT id_for_vendor, app_session_id, count(accepted) AS actions,
       first(usage_duration ORDER BY device_timestamp, row_id) FILTER (usage_duration IS NOT NULL) AS opening
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL AND app_session_id IS NOT NULL
GROUP BY id_for_vendor, app_session_id
