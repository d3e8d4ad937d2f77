-- The features and the label of every user, before incomplete users are dropped.
SELECT id_for_vendor, total_usage_time, num_unique_features, num_of_unique_sessions, accepted_mean,
       actions_count, gdp_value,
       coalesce(delta_s_between_sessions_mean, 0) AS delta_s_between_sessions_mean,
       coalesce(delta_s_between_sessions_median, 0) AS delta_s_between_sessions_median,
       coalesce(delta_s_between_sessions_std, 0) AS delta_s_between_sessions_std,
       device_ipad, device_iphone, device_ipod, action_per_session,
       total_usage_time * num_of_unique_sessions * action_per_session AS normalize_usage_time,
       floor(subscriber_mean)::INT AS subscriber
FROM user_usage_aggregates
LEFT JOIN user_gdp_tier USING (id_for_vendor)
LEFT JOIN event_gap_stats USING (id_for_vendor)
LEFT JOIN device_one_hot USING (id_for_vendor)
LEFT JOIN actions_per_session USING (id_for_vendor)
