WITH s AS (
    SELECT DISTINCT user_id, channel_id FROM ev
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
), pz AS (
    SELECT l.zone_id, s.channel_id, count(*) AS local_subscribers FROM s JOIN latest_located l USING (user_id) GROUP BY ALL
)
SELECT l.user_id, CAST(row_number() OVER best AS INTEGER) AS rank, pz.channel_id, pz.local_subscribers
FROM latest_located l JOIN pz USING (zone_id)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = l.user_id AND s.channel_id = pz.channel_id)
WINDOW best AS (PARTITION BY l.user_id ORDER BY pz.local_subscribers DESC, pz.channel_id)
QUALIFY row_number() OVER best <= 5
