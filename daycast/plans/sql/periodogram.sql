WITH numbered AS (
    SELECT sku_category, sales, row_number() OVER (PARTITION BY sku_category ORDER BY sale_date) - 1 AS t,
           count(*) OVER (PARTITION BY sku_category) AS n
    FROM category_daily_mean
    WHERE sales IS NOT NULL
),
detrended AS (
    SELECT *, sales - regr_intercept(sales, t) OVER series - regr_slope(sales, t) OVER series * t AS remainder
    FROM numbered
    WHERE n >= 3
    WINDOW series AS (PARTITION BY sku_category)
),
waves AS (SELECT *, 2 * pi() * k * t / n AS angle FROM (SELECT *, unnest(range(n // 2 + 1)) AS k FROM detrended))
SELECT sku_category, k::INT AS k, k * 365.2425e0 / n AS frequency,
       CASE WHEN k = 0 THEN 0 WHEN 2 * k = n THEN 1 ELSE 2 END
           * (sum(remainder * cos(angle)) ** 2 + sum(remainder * sin(angle)) ** 2) / n ** 2 AS power
FROM waves
GROUP BY sku_category, k, n
