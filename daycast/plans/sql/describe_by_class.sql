WITH summaries AS (
    SELECT class, feature,
           unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
           unnest([count(amount), avg(amount), stddev_samp(amount), min(amount), quantile_cont(amount, 0.25),
                   median(amount), quantile_cont(amount, 0.75), max(amount)]) AS figure
    FROM feature_values
    WHERE feature <> 'subscriber'
    GROUP BY class, feature
)
SELECT feature, statistic,
       max(figure) FILTER (class = 1) AS subscriber_value,
       max(figure) FILTER (class = 0) AS no_subscriber_value
FROM summaries
GROUP BY feature, statistic
