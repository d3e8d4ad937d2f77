SELECT id_for_vendor, count(*) AS sessions, coalesce(sum(opening), 0) AS opening_seconds
FROM session_summaries
GROUP BY id_for_vendor
