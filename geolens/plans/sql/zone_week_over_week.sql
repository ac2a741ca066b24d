WITH w AS (
    SELECT zone_id, date_trunc('week', CAST(ts AS DATE))::DATE AS week, count(*) FILTER (WHERE event_type = 'message') AS messages
    FROM timed_zoned WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT a.zone_id, a.week, a.messages, coalesce(b.messages, 0) AS prev_messages, a.messages - coalesce(b.messages, 0) AS change
FROM w a LEFT JOIN w b ON a.zone_id = b.zone_id AND b.week = a.week - INTERVAL 7 DAY
