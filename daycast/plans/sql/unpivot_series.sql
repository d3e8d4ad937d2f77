SELECT sku_category, sale_date, measure, amount
FROM category_daily_mean UNPIVOT (amount FOR measure IN (sales, onpromotion))
