WITH days AS (
    SELECT day_of_week, residual, coalesce(onpromotion, 0) AS promotion,
           promotion - avg(promotion) OVER (PARTITION BY day_of_week) AS excess
    FROM trend_fit JOIN hybrid_train_design USING (sku_category, sale_date)
),
pooled AS (SELECT coalesce(sum(excess * residual) / nullif(sum(excess * excess), 0), 0) AS lift FROM days),
weekdays AS (
    SELECT day_of_week, avg(residual - (SELECT lift FROM pooled) * promotion) AS effect
    FROM days
    GROUP BY day_of_week
),
parts AS (
    SELECT sku_category, sale_date, intercept + slope * trend AS trend_forecast,
           coalesce(effect, 0) + (SELECT lift FROM pooled) * coalesce(onpromotion, 0) AS residual_forecast
    FROM hybrid_test_design
    JOIN (SELECT DISTINCT sku_category, intercept, slope FROM trend_fit) USING (sku_category)
    LEFT JOIN weekdays USING (day_of_week)
)
SELECT *, trend_forecast + residual_forecast AS forecast FROM parts
