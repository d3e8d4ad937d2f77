SELECT attribute, attribute_value, count(*) AS n_stores
FROM (SELECT * REPLACE (store_group::VARCHAR AS store_group) FROM stores)
UNPIVOT (attribute_value FOR attribute IN (geo, province, store_type, store_group))
GROUP BY attribute, attribute_value
