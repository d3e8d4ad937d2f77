SELECT id_for_vendor, * EXCLUDE id_for_vendor
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_for_vendor ORDER BY row_id) = 1
