SELECT id_for_vendor,
       coalesce(sum(usage_duration), 0) / 3600 AS total_usage_time,
       count(DISTINCT feature_name) AS num_unique_features,
       count(DISTINCT app_session_id) AS num_of_unique_sessions,
       avg(accepted) AS accepted_mean,
       count(accepted) AS actions_count,
       avg(subscriber) AS subscriber_mean
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL
GROUP BY id_for_vendor
