SELECT id_for_vendor,
       CASE WHEN device ILIKE '%ipad%' THEN 'ipad'
            WHEN device ILIKE '%iphone%' THEN 'iphone'
            WHEN device ILIKE '%ipod%' THEN 'ipod'
            ELSE lower(device) END AS device_family,
       if(device_family = 'ipad', 1, 0) AS device_ipad,
       if(device_family = 'iphone', 1, 0) AS device_iphone,
       if(device_family = 'ipod', 1, 0) AS device_ipod
FROM first_non_null_per_user
