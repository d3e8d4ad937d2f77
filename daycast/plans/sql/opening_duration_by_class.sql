SELECT if(subscriber = 1, 'subscriber', 'no_subscriber') AS population, count(*) AS n,
       avg(opening_seconds) AS mean, stddev_samp(opening_seconds) AS std, min(opening_seconds) AS min_value,
       quantile_cont(opening_seconds, 0.25) AS q1, median(opening_seconds) AS median,
       quantile_cont(opening_seconds, 0.75) AS q3, max(opening_seconds) AS max_value
FROM session_opening_duration JOIN user_feature_table USING (id_for_vendor)
GROUP BY subscriber
