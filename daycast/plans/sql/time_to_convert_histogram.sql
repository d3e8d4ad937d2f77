WITH bins AS (
    SELECT if(min(wait_minutes) = max(wait_minutes), 720, 0) AS margin,
           min(wait_minutes) - margin AS low,
           max(wait_minutes) + margin - low AS span,
           unnest(range(10))::INT AS bin
    FROM conversion_waits
    HAVING count(*) > 0
)
SELECT bin, (low + span * bin / 10) / 1440 AS lower_days, (low + span * (bin + 1) / 10) / 1440 AS upper_days,
       count(wait_minutes) AS users
FROM bins LEFT JOIN conversion_waits ON bin = least((wait_minutes - low) * 10 // span, 9)
GROUP BY bin, low, span
