WITH slots AS (
    SELECT sku_category, year(sale_date)::INT AS sale_year, unnest(['dayofyear', 'week']) AS axis,
           unnest([dayofyear(sale_date), weekofyear(sale_date)])::INT AS slot, sales
    FROM category_daily_mean
    WHERE year(sale_date) > 2015 AND sales IS NOT NULL
)
SELECT sku_category, sale_year, axis, slot, count(*) AS n_days, avg(sales) AS mean_sales FROM slots GROUP BY ALL
