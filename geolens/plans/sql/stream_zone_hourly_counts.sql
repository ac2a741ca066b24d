SELECT zone_id, date_trunc('hour', ts) AS window_start, count(*) AS messages
FROM zev WHERE event_type = 'message' AND ts IS NOT NULL GROUP BY ALL
