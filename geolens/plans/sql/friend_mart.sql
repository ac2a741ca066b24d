SELECT user_left, user_right, TIMESTAMP '2024-02-01 00:00:00' AS processed_dttm, zone_id,
       timezone('Australia/Sydney', TIMESTAMP '2024-02-01 00:00:00' AT TIME ZONE 'UTC') AS local_time
FROM pair_dist WHERE distance_km <= 30
