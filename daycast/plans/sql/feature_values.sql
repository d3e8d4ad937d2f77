-- The feature table in long form, with the label both as a feature and as each row's class.
SELECT id_for_vendor, class, feature, amount::DOUBLE AS amount
FROM (SELECT *, subscriber AS class FROM user_feature_table)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (id_for_vendor, class))))
