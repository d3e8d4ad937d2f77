-- The sales history with null in place of figures that are not finite.
SELECT * REPLACE (if(isfinite(sales), sales, NULL) AS sales) FROM sales_history
