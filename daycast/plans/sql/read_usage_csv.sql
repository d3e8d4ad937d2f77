WITH typed AS (
    SELECT f, line_id, try_cast(f[1] AS BIGINT) AS row_id, f[2] AS id_for_vendor,
           try_cast(f[3] AS TIMESTAMP) AS device_timestamp, try_cast(f[4] AS TIMESTAMP) AS install_date,
           try_cast(f[5] AS TIMESTAMP) AS subscription_date, f[6] AS app_session_id, f[7] AS feature_name,
           try_cast(f[8] AS DOUBLE) AS usage_duration, try_cast(f[9] AS INT) AS accepted, f[10] AS device,
           f[11] AS country, try_cast(f[12] AS INT) AS subscriber
    FROM csv_records
    WHERE delivery = 'usage' AND len(f) = 12
)
SELECT * EXCLUDE f
FROM typed
WHERE f[1] SIMILAR TO '\d+' AND row_id IS NOT NULL
  AND (f[3] IS NULL OR strftime(device_timestamp, '%Y-%m-%d %H:%M:%S') = f[3])
  AND (f[4] IS NULL OR strftime(install_date, '%Y-%m-%d %H:%M:%S') = f[4])
  AND (f[5] IS NULL OR strftime(subscription_date, '%Y-%m-%d %H:%M:%S') = f[5])
  AND (f[8] IS NULL OR f[8] SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(usage_duration))
  AND coalesce(f[9], '0') IN ('0', '1') AND coalesce(f[12], '0') IN ('0', '1')
