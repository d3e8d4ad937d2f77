WITH members AS (
    SELECT unnest(['all', if(class = 1, 'subscriber', 'no_subscriber')]) AS population, feature, amount
    FROM feature_values
    WHERE amount IS NOT NULL
),
boxes AS (
    SELECT population, feature, count(*) AS n, quantile_cont(amount, 0.25) AS q1, median(amount) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM members
    GROUP BY population, feature
),
fenced AS (
    SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM members JOIN boxes USING (population, feature)
)
SELECT population, feature, n, q1, median, q3,
       least(min(amount) FILTER (inside), q1) AS whisker_low,
       greatest(max(amount) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY population, feature, n, q1, median, q3
