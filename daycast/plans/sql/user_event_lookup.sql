SELECT row_id, row_number() OVER (ORDER BY device_timestamp, row_id) AS event_no,
       device_timestamp, app_session_id, feature_name, usage_duration, accepted
FROM clean_usage_events
WHERE id_for_vendor = '0000000000'
