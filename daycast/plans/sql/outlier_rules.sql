SELECT *
FROM user_feature_table
WHERE total_usage_time < 8 AND actions_count < 100
  AND delta_s_between_sessions_mean < 500 AND delta_s_between_sessions_median < 500
  AND delta_s_between_sessions_std < 400 AND action_per_session < 30 AND normalize_usage_time < 250
