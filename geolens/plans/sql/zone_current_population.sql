SELECT l.zone_id, min(l.city) AS city, count(*) AS users,
       count(*) FILTER (WHERE h.home_zone_id = l.zone_id) AS at_home
FROM latest_located l LEFT JOIN homes h USING (user_id) GROUP BY l.zone_id
