SELECT user_id, city AS act_city, timezone, ts AS last_ts,
       timezone(timezone, ts AT TIME ZONE 'UTC') AS local_time
FROM latest_located
