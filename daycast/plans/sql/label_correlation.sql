SELECT feature, count(amount) AS n, nullif(corr(amount, class), 'nan') AS correlation
FROM feature_values
WHERE feature <> 'subscriber'
GROUP BY feature
