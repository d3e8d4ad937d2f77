SELECT split, tp + fp AS flagged, tp, threshold, tp / flagged AS precision_score,
       if(positives = 0, 1, tp / positives) AS recall_score, positives / (positives + negatives) AS no_skill
FROM threshold_counts
UNION ALL
SELECT DISTINCT split, 0, 0, NULL, 1, 0, positives / (positives + negatives) FROM threshold_counts
