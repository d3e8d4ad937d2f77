SELECT id_for_vendor,
       string_agg(feature, ',' ORDER BY feature) AS null_columns,
       bool_or(feature IN ('accepted_mean', 'gdp_value', 'subscriber')) AS dropped
FROM assembled_features UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE id_for_vendor)))
WHERE amount IS NULL
GROUP BY id_for_vendor
