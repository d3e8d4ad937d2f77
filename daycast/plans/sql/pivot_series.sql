WITH ranking AS (
    SELECT sku_category,
           row_number() OVER (ORDER BY round(coalesce(sum(sales), 0), 6) DESC, sku_category) AS place
    FROM finite_sales
    GROUP BY sku_category
)
SELECT *
FROM (SELECT sale_date, 'sales_' || place AS heading, sales FROM finite_sales JOIN ranking USING (sku_category))
PIVOT (avg(sales) FOR heading IN ('sales_1', 'sales_2', 'sales_3', 'sales_4', 'sales_5',
                                  'sales_6', 'sales_7', 'sales_8', 'sales_9', 'sales_10'))
