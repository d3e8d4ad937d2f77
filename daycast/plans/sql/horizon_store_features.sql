WITH learned AS (
    SELECT DISTINCT geo, geo_code, province, province_code, store_type, store_type_code
    FROM store_features JOIN stores USING (store_id)
)
SELECT sales_horizon.*,
       (SELECT any_value(geo_code) FROM learned WHERE geo = stores.geo) AS geo_code,
       (SELECT any_value(province_code) FROM learned WHERE province = stores.province) AS province_code,
       (SELECT any_value(store_type_code) FROM learned WHERE store_type = stores.store_type) AS store_type_code,
       store_group
FROM sales_horizon JOIN stores USING (store_id)
