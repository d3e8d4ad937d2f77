WITH points AS (SELECT *, max(fp) OVER (PARTITION BY split) - fp AS tn FROM roc_curve)
SELECT split, threshold, sqrt(tpr * (1 - fpr)) AS gmean, tpr, fpr
FROM points
WHERE gmean IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY split ORDER BY tp::HUGEINT * tn DESC, threshold DESC) = 1
