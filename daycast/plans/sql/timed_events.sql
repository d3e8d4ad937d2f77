-- Every usage event with its whole minutes since install, to the event and to the subscription.
SELECT * REPLACE (if(isfinite(usage_duration), usage_duration, NULL) AS usage_duration),
       floor((epoch_us(device_timestamp) - epoch_us(install_date)) / 60000000)::BIGINT AS event_minutes,
       floor((epoch_us(subscription_date) - epoch_us(install_date)) / 60000000)::BIGINT AS wait_minutes
FROM usage_events
