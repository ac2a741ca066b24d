SELECT user_id, zone_id, city AS act_city, ts AS last_ts,
       timezone('Australia/Sydney', ts AT TIME ZONE 'UTC') AS local_time
FROM latest_located
