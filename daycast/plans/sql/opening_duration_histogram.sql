WITH openings AS (
    SELECT subscriber, round(opening_seconds, 6) AS seconds, least(floor(seconds / 8), 49) AS bin
    FROM session_opening_duration JOIN user_feature_table USING (id_for_vendor)
    WHERE seconds BETWEEN 0 AND 400
),
bins AS (SELECT subscriber, unnest(range(50))::INT AS bin FROM (VALUES (0), (1)) AS classes (subscriber))
SELECT subscriber, bins.bin, 8e0 * bins.bin AS lower_seconds, count(seconds) AS users,
       users / nullif(8 * sum(users) OVER (PARTITION BY subscriber), 0) AS density
FROM bins LEFT JOIN openings USING (subscriber, bin)
GROUP BY subscriber, bins.bin
