WITH kept AS (
    SELECT * FROM finite_sales
    QUALIFY row_id = max(row_id) OVER (PARTITION BY store_id, sku_category, sale_date)
),
restated AS (
    SELECT * FROM read_sales_csv
    WHERE dataset = 'train'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY store_id, sku_category, sale_date)
)
SELECT store_id, sku_category, sale_date,
       if(line_id IS NULL, kept.sales, restated.sales) AS sales,
       if(line_id IS NULL, kept.onpromotion, restated.onpromotion) AS onpromotion,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM kept FULL JOIN restated USING (store_id, sku_category, sale_date)
