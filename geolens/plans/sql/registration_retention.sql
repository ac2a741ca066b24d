WITH active AS (SELECT DISTINCT user_id, date_trunc('week', CAST(ts AS DATE))::DATE AS w FROM timed_zoned WHERE user_id IS NOT NULL),
sizes AS (SELECT week, zone_id, count(*) AS registered FROM regs GROUP BY ALL)
SELECT s.week, s.zone_id, CAST((a.w - s.week) // 7 AS INTEGER) AS weeks_later, s.registered, count(DISTINCT r.user_id) AS active
FROM sizes s JOIN regs r ON r.week = s.week AND r.zone_id IS NOT DISTINCT FROM s.zone_id JOIN active a USING (user_id)
GROUP BY ALL
