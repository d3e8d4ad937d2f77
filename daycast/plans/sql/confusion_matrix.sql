WITH cells AS (
    SELECT split, unnest(['TN', 'FP', 'FN', 'TP']) AS cell, unnest([0, 0, 1, 1]) AS actual,
           unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS n
    FROM threshold_comparison
    WHERE multiplier = 1
)
SELECT *, if(n = 0, 0, n / sum(n) OVER (PARTITION BY split, actual)) AS class_share FROM cells
