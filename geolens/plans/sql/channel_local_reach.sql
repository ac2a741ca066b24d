WITH s AS (
    SELECT DISTINCT user_id, channel_id FROM ev
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
), pz AS (
    SELECT s.channel_id, l.zone_id, count(*) AS local_subscribers
    FROM s JOIN latest_located l USING (user_id) GROUP BY ALL
)
SELECT pz.channel_id, pz.zone_id, z.city, pz.local_subscribers,
       pz.local_subscribers / sum(pz.local_subscribers) OVER (PARTITION BY pz.channel_id) AS share
FROM pz LEFT JOIN zones z USING (zone_id)
