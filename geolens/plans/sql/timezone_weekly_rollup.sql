WITH r AS (
    SELECT date_trunc('week', CAST(t.ts AS DATE))::DATE AS week, z.timezone, t.zone_id, t.event_type
    FROM timed_zoned t LEFT JOIN zones z USING (zone_id)
)
SELECT week, 'timezone' AS level, timezone,
       count(*) FILTER (WHERE event_type = 'message') AS messages,
       count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
       count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
FROM r WHERE zone_id IS NOT NULL GROUP BY week, timezone
UNION ALL
SELECT week, 'all', NULL,
       count(*) FILTER (WHERE event_type = 'message'),
       count(*) FILTER (WHERE event_type = 'reaction'),
       count(*) FILTER (WHERE event_type = 'subscription')
FROM r GROUP BY week
