-- Per split and distinct score: the rows of each class with that score, at or above it, and in all.
SELECT split, score AS threshold,
       count(*) FILTER (subscriber = 1) AS ones,
       count(*) FILTER (subscriber = 0) AS zeros,
       (sum(ones) OVER falling)::BIGINT AS tp,
       (sum(zeros) OVER falling)::BIGINT AS fp,
       (sum(ones) OVER (PARTITION BY split))::BIGINT AS positives,
       (sum(zeros) OVER (PARTITION BY split))::BIGINT AS negatives
FROM score_log
WHERE subscriber IN (0, 1) AND isfinite(score)
GROUP BY split, score
WINDOW falling AS (PARTITION BY split ORDER BY score DESC)
