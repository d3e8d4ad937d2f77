SELECT id_for_vendor, count(*) AS sessions, avg(actions) AS action_per_session
FROM session_summaries
GROUP BY id_for_vendor
