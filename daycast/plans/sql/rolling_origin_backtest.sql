WITH trials AS (
    SELECT *, unnest(['2016-12-31', '2017-01-31', '2017-02-28', '2017-03-31', '2017-04-30', '2017-05-31'])::DATE
              AS cutoff
    FROM hybrid_train_design
    WHERE sales IS NOT NULL
),
lines AS (
    SELECT sku_category, cutoff, count(*) AS n_train,
           regr_intercept(sales, trend) AS intercept, regr_slope(sales, trend) AS slope
    FROM trials
    WHERE sale_date <= cutoff
    GROUP BY sku_category, cutoff
),
misses AS (
    SELECT *, sales - intercept - slope * trend AS miss
    FROM trials JOIN lines USING (sku_category, cutoff)
    WHERE n_train >= 2 AND sale_date - cutoff BETWEEN 1 AND 28
)
SELECT sku_category, cutoff, n_train, count(*) AS n_days,
       sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM misses
GROUP BY sku_category, cutoff, n_train
