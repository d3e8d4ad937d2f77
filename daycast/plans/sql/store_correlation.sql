WITH numbered AS (
    SELECT store_id, sales, row_number() OVER (PARTITION BY store_id ORDER BY row_id) AS ordinal
    FROM finite_sales
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(a.sales + b.sales) AS n,
       nullif(corr(a.sales, b.sales), 'nan') AS correlation
FROM numbered AS a JOIN numbered AS b USING (ordinal)
GROUP BY a.store_id, b.store_id
