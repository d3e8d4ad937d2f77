SELECT sku_category, sale_date, sales, if(count(sales) OVER recent = 120, avg(sales) OVER recent, NULL) AS moving_avg
FROM category_daily_mean
WINDOW recent AS (PARTITION BY sku_category ORDER BY sale_date ROWS 119 PRECEDING)
