SELECT sku_category, year(sale_date)::INT AS sale_year, (isodow(sale_date) - 1)::INT AS dayofweek,
       count(*) AS n_days, avg(sales) AS mean_sales
FROM category_daily_mean
WHERE year(sale_date) > 2015 AND sales IS NOT NULL
GROUP BY ALL
