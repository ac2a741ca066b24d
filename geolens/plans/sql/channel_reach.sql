WITH s AS (
    SELECT DISTINCT user_id, channel_id FROM ev
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
), sz AS (SELECT s.channel_id, s.user_id, l.zone_id FROM s LEFT JOIN latest_located l USING (user_id)),
pz AS (SELECT channel_id, zone_id, count(*) AS n FROM sz WHERE zone_id IS NOT NULL GROUP BY channel_id, zone_id
       QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, zone_id) = 1)
SELECT sz.channel_id, count(*) AS subscribers, count(sz.zone_id) AS located_subscribers,
       count(DISTINCT sz.zone_id) AS zones, min(pz.zone_id) AS top_zone_id
FROM sz LEFT JOIN pz USING (channel_id) GROUP BY sz.channel_id
