SELECT sku_category, sale_date, count(*) AS n_rows, avg(sales) AS sales, avg(onpromotion) AS onpromotion
FROM finite_sales
GROUP BY sku_category, sale_date
