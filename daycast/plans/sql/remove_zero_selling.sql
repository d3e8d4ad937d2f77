SELECT * FROM finite_sales ANTI JOIN zero_selling_pairs USING (store_id, sku_category)
