WITH days AS (
    SELECT *, if(sale_date <= DATE '2017-05-31', 'train', 'val') AS split
    FROM hybrid_train_design
    WHERE sales IS NOT NULL
),
lines AS (
    SELECT sku_category, if(count(*) = 1, 0, regr_slope(sales, trend)) AS slope,
           avg(sales) - slope * avg(trend) AS intercept
    FROM days
    WHERE split = 'train'
    GROUP BY sku_category
)
SELECT sku_category, sale_date, dense_rank() OVER (ORDER BY sku_category) AS category_no, split, sales AS actual,
       if(split = 'train', intercept + slope * trend, NULL) AS fitted,
       if(split = 'val', intercept + slope * trend, NULL) AS forecast
FROM days LEFT JOIN lines USING (sku_category)
