WITH daily AS (
    SELECT store_id, sku_category, sale_date, avg(sales) AS sales
    FROM finite_sales
    WHERE sales IS NOT NULL
    GROUP BY store_id, sku_category, sale_date
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS n,
       nullif(corr(a.sales, b.sales), 'nan') AS correlation
FROM daily AS a JOIN daily AS b USING (sku_category, sale_date)
WHERE a.store_id < b.store_id
GROUP BY a.store_id, b.store_id
