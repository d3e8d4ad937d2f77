WITH cells AS (
    SELECT *, printf('%s = %d (%sR = %.2f%%)', cell, n, cell, round(100 * class_share, 2)) AS caption
    FROM confusion_matrix
)
SELECT split, actual, max(caption) FILTER (predicted = 0) AS predicted_0,
       max(caption) FILTER (predicted = 1) AS predicted_1
FROM cells
GROUP BY split, actual
