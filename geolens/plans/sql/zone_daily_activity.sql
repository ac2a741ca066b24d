SELECT CAST(ts AS DATE) AS date, zone_id,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) AS active_users
FROM timed_zoned GROUP BY ALL
