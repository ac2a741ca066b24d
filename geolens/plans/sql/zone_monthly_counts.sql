WITH c AS (
    SELECT date_trunc('month', CAST(ts AS DATE))::DATE AS month, zone_id,
           count(*) FILTER (WHERE event_type = 'message') AS messages,
           count(*) FILTER (WHERE event_type = 'reaction') AS reactions,
           count(*) FILTER (WHERE event_type = 'subscription') AS subscriptions
    FROM timed_zoned GROUP BY ALL
), r AS (SELECT month, zone_id, count(*) AS registrations FROM regs GROUP BY ALL)
SELECT c.*, coalesce(r.registrations, 0) AS registrations
FROM c LEFT JOIN r ON c.month = r.month AND c.zone_id IS NOT DISTINCT FROM r.zone_id
