WITH points AS (
    SELECT split, fp, tp, threshold, positives, negatives
    FROM threshold_counts
    WINDOW falling AS (PARTITION BY split ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
         OR ones <> lead(ones, 1, -1) OVER falling
         OR zeros <> lead(zeros, 1, -1) OVER falling
    UNION ALL
    SELECT split, 0, 0, max(threshold) + 1, positives, negatives
    FROM threshold_counts
    GROUP BY split, positives, negatives
)
SELECT split, fp, tp, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr FROM points
