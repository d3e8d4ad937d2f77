SELECT DISTINCT sale_date, trend, trend ** 2 AS trend_2, trend ** 3 AS trend_3 FROM hybrid_train_design
