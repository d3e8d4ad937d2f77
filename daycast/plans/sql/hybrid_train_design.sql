WITH daily AS (
    SELECT sku_category, sale_date, avg(sales) AS sales,
           (dense_rank() OVER (ORDER BY sale_date))::INT AS trend, avg(onpromotion) AS onpromotion
    FROM remove_zero_selling
    GROUP BY sku_category, sale_date
)
SELECT * EXCLUDE total_sales
FROM daily JOIN calendar_fields USING (sale_date) JOIN category_sales_tier USING (sku_category)
