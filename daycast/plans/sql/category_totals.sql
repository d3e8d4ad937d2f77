SELECT sku_category, round(coalesce(sum(sales), 0), 6) AS total_sales,
       row_number() OVER (ORDER BY total_sales, sku_category) AS sales_rank
FROM finite_sales
WHERE year(sale_date) > 2016
GROUP BY sku_category
