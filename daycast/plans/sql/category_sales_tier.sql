WITH totals AS (
    SELECT sku_category, round(sum(sales), 6) AS total_sales,
           quantile_cont(total_sales, [0.25, 0.5, 0.75]) OVER () AS edges
    FROM remove_zero_selling
    GROUP BY sku_category
)
SELECT sku_category, total_sales,
       (edges[1] < total_sales)::INT + (edges[2] < total_sales)::INT + (edges[3] < total_sales)::INT AS sale_amount
FROM totals
