SELECT count(*) AS users, avg(wait) AS mean, stddev_samp(wait) AS std, min(wait) AS min_value,
       quantile_cont(wait, 0.25) AS q1, median(wait) AS median, quantile_cont(wait, 0.75) AS q3,
       max(wait) AS max_value
FROM (SELECT wait_minutes / 1440 AS wait FROM conversion_waits)
