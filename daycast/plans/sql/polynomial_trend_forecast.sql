-- The parabola is the line plus the part of its residuals that squared time, itself freed of the line, explains.
WITH centred AS (SELECT *, avg(trend) OVER (PARTITION BY sku_category) AS centre FROM trend_fit),
bent AS (
    SELECT *, regr_intercept((trend - centre) ** 2, trend - centre) OVER series AS bend_level,
           regr_slope((trend - centre) ** 2, trend - centre) OVER series AS bend_slope
    FROM centred
    WINDOW series AS (PARTITION BY sku_category)
),
fits AS (
    SELECT sku_category, intercept, slope, centre, bend_level, bend_slope, least(count(*) - 1, 2)::INT AS degree,
           regr_slope(residual, (trend - centre) * (trend - centre - bend_slope)) AS curvature
    FROM bent
    GROUP BY ALL
)
SELECT sku_category, sale_date, trend, degree,
       intercept + slope * trend
           + if(degree = 2, curvature * ((trend - centre) * (trend - centre - bend_slope) - bend_level), 0) AS forecast
FROM hybrid_test_design JOIN fits USING (sku_category)
