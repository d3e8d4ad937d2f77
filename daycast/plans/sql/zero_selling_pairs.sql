SELECT store_id, sku_category, count(*) AS n_rows, row_number() OVER (ORDER BY sku_category, store_id) AS pair_no
FROM finite_sales
GROUP BY store_id, sku_category
HAVING round(coalesce(sum(sales), 0), 6) = 0
