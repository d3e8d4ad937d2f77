WITH chosen AS (
    SELECT *, (tp + fn) / (tp + fp + fn + tn) AS share FROM threshold_comparison WHERE multiplier = 1
)
SELECT split, 'model' AS scorer, precision_score, recall_score, f1_score FROM chosen
UNION ALL
SELECT split, 'no_skill', share, 0.5, 2 * share * 0.5 / (share + 0.5) FROM chosen
