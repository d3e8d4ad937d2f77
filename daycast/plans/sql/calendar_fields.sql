-- The calendar fields of every date in the history and the horizon.
SELECT sale_date,
       month(sale_date)::INT AS month,
       day(sale_date)::INT AS day_of_month,
       dayofyear(sale_date)::INT AS day_of_year,
       ((day(sale_date) + 6) // 7)::INT AS week_of_month,
       weekofyear(sale_date)::INT AS week_of_year,
       isodow(sale_date)::INT AS day_of_week,
       (dayname(sale_date) IN ('Friday', 'Saturday', 'Sunday'))::INT AS is_wknd,
       quarter(sale_date)::INT AS quarter,
       (quarter(sale_date + INTERVAL 1 MONTH) - 1)::INT AS season
FROM (SELECT sale_date FROM sales_history UNION SELECT sale_date FROM sales_horizon)
