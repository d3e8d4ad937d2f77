WITH scores AS (
    SELECT id_for_vendor, split, subscriber, if(isfinite(score), score, NULL) AS score,
           coalesce((SELECT threshold FROM best_gmean_threshold WHERE split = 'val'), 0.5) AS threshold
    FROM score_log
)
SELECT *, if(score >= threshold, 1, 0) AS predicted FROM scores
