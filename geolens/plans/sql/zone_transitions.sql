SELECT from_zone_id, to_zone_id, count(*) AS moves, count(DISTINCT user_id) AS users FROM (
    SELECT user_id, zone_id AS from_zone_id, lead(zone_id) OVER (PARTITION BY user_id ORDER BY visit_no) AS to_zone_id
    FROM visits) WHERE to_zone_id IS NOT NULL GROUP BY ALL
