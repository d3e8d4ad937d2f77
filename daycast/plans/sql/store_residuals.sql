SELECT row_id, store_id, sku_category, sale_date, forecast AS category_forecast, sales,
       forecast - sales AS residual
FROM finite_sales JOIN (SELECT DISTINCT * FROM forecast_log) USING (sku_category, sale_date)
WHERE isfinite(forecast)
