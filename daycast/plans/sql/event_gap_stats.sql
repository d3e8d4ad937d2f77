SELECT id_for_vendor, count(*) AS gaps,
       avg(gap_seconds) AS delta_s_between_sessions_mean,
       median(gap_seconds) AS delta_s_between_sessions_median,
       coalesce(stddev_samp(gap_seconds), 0) AS delta_s_between_sessions_std
FROM event_gaps
GROUP BY id_for_vendor
