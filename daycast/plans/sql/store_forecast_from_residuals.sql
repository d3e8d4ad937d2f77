WITH offsets AS (
    SELECT store_id, sku_category, avg(residual) AS mean_residual
    FROM store_residuals
    WHERE sale_date <= DATE '2017-05-31'
    GROUP BY store_id, sku_category
)
SELECT DISTINCT store_id, sku_category, sale_date, category_forecast,
       coalesce(mean_residual, 0) AS store_offset, category_forecast - store_offset AS sales_per_geo
FROM store_residuals LEFT JOIN offsets USING (store_id, sku_category)
WHERE sale_date >= DATE '2017-06-01'
