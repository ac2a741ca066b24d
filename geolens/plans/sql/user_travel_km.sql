SELECT user_id, count(*) - 1 AS legs, coalesce(sum(leg_km), 0.0) AS travel_km FROM (
    SELECT user_id,
           CASE WHEN plat IS NOT NULL THEN
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(lat) - radians(plat)) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END AS leg_km
    FROM (SELECT v.user_id, z.lat, z.lon,
                 lag(z.lat) OVER (PARTITION BY v.user_id ORDER BY v.visit_no) AS plat,
                 lag(z.lon) OVER (PARTITION BY v.user_id ORDER BY v.visit_no) AS plon
          FROM visits v JOIN zones z USING (zone_id)))
GROUP BY user_id
