WITH active AS (
    SELECT *, min(store_id) OVER (PARTITION BY geo) AS geo_seen,
           min(store_id) OVER (PARTITION BY province) AS province_seen,
           min(store_id) OVER (PARTITION BY store_type) AS type_seen
    FROM stores SEMI JOIN sales_history USING (store_id)
),
ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY geo IS NULL, geo_seen) AS geo_rank,
           dense_rank() OVER (ORDER BY province IS NULL, province_seen) AS province_rank,
           dense_rank() OVER (ORDER BY store_type IS NULL, type_seen) AS type_rank
    FROM active
)
SELECT row_id, store_id, sku_category, sale_date,
       if(geo IS NULL, NULL, geo_rank - 1)::INT AS geo_code,
       if(province IS NULL, NULL, province_rank - 1)::INT AS province_code,
       if(store_type IS NULL, NULL, type_rank - 1)::INT AS store_type_code,
       store_group, onpromotion, sales
FROM finite_sales JOIN ranked USING (store_id)
