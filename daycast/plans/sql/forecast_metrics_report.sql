WITH days AS (
    SELECT sku_category, sales, forecast, sales - forecast AS miss,
           CASE WHEN sales <> 0 THEN abs(100 * miss / sales) WHEN miss <> 0 THEN 'infinity' END AS relative_miss
    FROM category_daily_mean JOIN (SELECT DISTINCT * FROM forecast_log) USING (sku_category, sale_date)
    WHERE sales IS NOT NULL AND isfinite(forecast)
)
SELECT sku_category, count(*) AS n_days, avg(miss ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       median(abs(miss)) AS median_absolute_error, avg(miss) AS bias,
       median(sales) AS median_sales_true, median(forecast) AS median_sales_pred,
       (quantile_disc(relative_miss, 0.5) - quantile_disc(-relative_miss, 0.5)) / 2 AS median_relative_error,
       if(bool_or(isinf(relative_miss)), NULL, stddev_samp(relative_miss) FILTER (isfinite(relative_miss)))
           AS std_relative_error,
       sum(sales) AS sum_of_sales,
       row_number() OVER (ORDER BY median_relative_error NULLS LAST, sku_category) AS error_rank
FROM days
GROUP BY sku_category
