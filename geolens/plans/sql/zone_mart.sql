WITH rows AS (
    SELECT date_trunc('month', CAST(ts AS DATE))::DATE AS month, date_trunc('week', CAST(ts AS DATE))::DATE AS week,
           zone_id, event_type, 0 AS reg
    FROM timed_zoned
    UNION ALL
    SELECT month, week, zone_id, 'registration', 1 FROM regs
), w AS (
    SELECT week, zone_id,
           count(*) FILTER (WHERE event_type = 'message') AS week_message,
           count(*) FILTER (WHERE event_type = 'reaction') AS week_reaction,
           count(*) FILTER (WHERE event_type = 'subscription') AS week_subscription,
           count(*) FILTER (WHERE reg = 1) AS week_user
    FROM rows GROUP BY ALL
), m AS (
    SELECT month, zone_id,
           count(*) FILTER (WHERE event_type = 'message') AS month_message,
           count(*) FILTER (WHERE event_type = 'reaction') AS month_reaction,
           count(*) FILTER (WHERE event_type = 'subscription') AS month_subscription,
           count(*) FILTER (WHERE reg = 1) AS month_user
    FROM rows GROUP BY ALL
), k AS (SELECT DISTINCT month, week, zone_id FROM rows WHERE reg = 0)
SELECT k.month, k.week, k.zone_id, w.week_message, w.week_reaction, w.week_subscription, w.week_user,
       m.month_message, m.month_reaction, m.month_subscription, m.month_user
FROM k
JOIN w ON w.week = k.week AND w.zone_id IS NOT DISTINCT FROM k.zone_id
JOIN m ON m.month = k.month AND m.zone_id IS NOT DISTINCT FROM k.zone_id
