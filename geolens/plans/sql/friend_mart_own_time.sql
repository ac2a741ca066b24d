SELECT d.user_left, d.user_right, TIMESTAMP '2024-02-01 00:00:00' AS processed_dttm, d.zone_id,
       timezone(z.timezone, TIMESTAMP '2024-02-01 00:00:00' AT TIME ZONE 'UTC') AS local_time
FROM pair_dist d JOIN positions p ON p.user_id = d.user_left LEFT JOIN zones z ON z.zone_id = p.zone_id
WHERE d.distance_km <= 30
