SELECT id_for_vendor, arg_min(COLUMNS(* EXCLUDE (row_id, id_for_vendor, device_timestamp,
       time_from_install_to_last_usage, time_from_install_to_subscribe)), row_id)
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL
GROUP BY id_for_vendor
