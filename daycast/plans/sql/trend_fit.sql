SELECT sku_category, sale_date, trend, sales,
       if(count(*) OVER series = 1, sales, regr_intercept(sales, trend) OVER series) AS intercept,
       if(count(*) OVER series = 1, 0, regr_slope(sales, trend) OVER series) AS slope,
       intercept + slope * trend AS fitted,
       sales - fitted AS residual
FROM hybrid_train_design
WHERE sales IS NOT NULL
WINDOW series AS (PARTITION BY sku_category)
