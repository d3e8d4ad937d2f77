WITH cases AS (
    SELECT split, subscriber, score, threshold AS base, unnest([1, 100]) AS multiplier
    FROM apply_threshold
    WHERE subscriber IN (0, 1) AND score IS NOT NULL
)
SELECT split, multiplier, base * multiplier AS threshold,
       count(*) FILTER (subscriber = 1 AND score >= base * multiplier) AS tp,
       count(*) FILTER (subscriber = 0 AND score >= base * multiplier) AS fp,
       count(*) FILTER (subscriber = 1) - tp AS fn,
       count(*) FILTER (subscriber = 0) - fp AS tn,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
       if(tp = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
FROM cases
GROUP BY split, multiplier, base
