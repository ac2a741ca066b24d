SELECT zone_id, count(*) AS pairs, count(DISTINCT user_left) AS users FROM pair_dist WHERE distance_km <= 30 GROUP BY zone_id
