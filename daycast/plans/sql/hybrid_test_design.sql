WITH daily AS (
    SELECT sku_category, sale_date, (dense_rank() OVER (ORDER BY sale_date))::INT AS horizon_step,
           (horizon_step + (SELECT count(DISTINCT sale_date) FROM remove_zero_selling))::INT AS trend,
           avg(onpromotion) AS onpromotion
    FROM remove_zero_selling_test
    GROUP BY sku_category, sale_date
)
SELECT * EXCLUDE total_sales
FROM daily JOIN calendar_fields USING (sale_date) LEFT JOIN category_sales_tier USING (sku_category)
