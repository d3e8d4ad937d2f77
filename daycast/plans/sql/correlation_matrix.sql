SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.amount + b.amount) AS n,
       nullif(corr(a.amount, b.amount), 'nan') AS correlation
FROM feature_values AS a JOIN feature_values AS b USING (id_for_vendor)
GROUP BY a.feature, b.feature
