SELECT feature, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min_value,
       quantile_cont(amount, 0.25) AS q1, median(amount) AS median, quantile_cont(amount, 0.75) AS q3,
       max(amount) AS max_value
FROM feature_values
GROUP BY feature
