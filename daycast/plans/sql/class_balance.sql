WITH counts (population, positives, negatives) AS (
    SELECT 'events', count(*) FILTER (subscriber = 1), count(*) FILTER (subscriber = 0)
    FROM clean_usage_events
    UNION ALL
    SELECT 'users', count(*) FILTER (subscriber = 1), count(*) FILTER (subscriber = 0)
    FROM first_non_null_per_user
    UNION ALL
    SELECT 'feature_table', count(*) FILTER (subscriber = 1), count(*) FILTER (subscriber = 0)
    FROM user_feature_table
)
SELECT *, 100 * positives / nullif(negatives, 0) AS ratio_percent FROM counts
