-- Each late subscriber's whole minutes between install and subscription.
SELECT id_for_vendor, round(60 * arg_min(time_from_install_to_subscribe, row_id))::BIGINT AS wait_minutes
FROM clean_usage_events
WHERE id_for_vendor IS NOT NULL AND subscription_date IS NOT NULL AND subscriber IS NOT NULL
GROUP BY id_for_vendor
