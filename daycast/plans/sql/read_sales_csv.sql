WITH typed AS (
    SELECT f, line_id, regexp_extract(file_name, '^(train|test)') AS dataset, try_cast(f[1] AS DATE) AS sale_date,
           try_cast(f[2] AS BIGINT) AS store_id, try_cast(f[3] AS BIGINT) AS sku_category,
           if(dataset = 'train', try_cast(f[4] AS DOUBLE), NULL) AS sales, try_cast(f[-1] AS INT) AS onpromotion
    FROM csv_records
    WHERE delivery = 'sales' AND len(f) = CASE dataset WHEN 'train' THEN 5 WHEN 'test' THEN 4 END
)
SELECT * EXCLUDE f, store_id IN (SELECT store_id FROM stores) AS known_store
FROM typed
WHERE strftime(sale_date, '%Y-%m-%d') = f[1]
  AND f[2] SIMILAR TO '\d+' AND store_id IS NOT NULL
  AND f[3] SIMILAR TO '\d+' AND sku_category IS NOT NULL
  AND (dataset = 'test' OR f[4] IS NULL OR f[4] SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(sales))
  AND (f[-1] IS NULL OR f[-1] SIMILAR TO '\d+' AND onpromotion IS NOT NULL)
