SELECT row_id, id_for_vendor, app_session_id,
       lag(row_id) OVER in_session AS previous_row_id,
       (epoch_us(device_timestamp) - lag(epoch_us(device_timestamp)) OVER in_session) // 1000000 AS gap_seconds
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL AND app_session_id IS NOT NULL
WINDOW in_session AS (PARTITION BY id_for_vendor, app_session_id ORDER BY device_timestamp, row_id)
QUALIFY previous_row_id IS NOT NULL
