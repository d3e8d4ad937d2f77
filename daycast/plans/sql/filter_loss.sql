WITH first_day AS (SELECT * FROM timed_events WHERE event_minutes <= 1440),
undecided AS (SELECT * FROM first_day WHERE wait_minutes IS NULL OR wait_minutes > 1440),
installed AS (SELECT * FROM undecided WHERE event_minutes >= 0),
steps (step, rule_name, rows_before, rows_after) AS (
    SELECT 1, 'within_first_day', (SELECT count(*) FROM timed_events), (SELECT count(*) FROM first_day)
    UNION ALL
    SELECT 2, 'no_early_subscription', (SELECT count(*) FROM first_day), (SELECT count(*) FROM undecided)
    UNION ALL
    SELECT 3, 'after_install', (SELECT count(*) FROM undecided), (SELECT count(*) FROM installed)
)
SELECT *, 1 - rows_after / nullif(rows_before, 0) AS loss FROM steps
