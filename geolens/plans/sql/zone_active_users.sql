SELECT date_trunc('week', CAST(ts AS DATE))::DATE AS week, zone_id, count(DISTINCT user_id) AS active_users
FROM timed_zoned GROUP BY ALL
