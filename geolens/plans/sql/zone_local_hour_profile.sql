SELECT zone_id, CAST(hour(timezone(timezone, ts AT TIME ZONE 'UTC')) AS INTEGER) AS local_hour, count(*) AS messages
FROM zev WHERE event_type = 'message' AND ts IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL
