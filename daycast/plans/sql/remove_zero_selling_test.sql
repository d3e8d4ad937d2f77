SELECT * FROM sales_horizon ANTI JOIN zero_selling_pairs USING (store_id, sku_category)
