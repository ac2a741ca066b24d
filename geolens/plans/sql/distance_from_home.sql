SELECT l.user_id, h.home_city, l.city AS act_city,
       2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(z.lat) - radians(l.lat)) / 2), 2)
           + cos(radians(l.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(l.lon)) / 2), 2)))) AS distance_km
FROM latest_located l JOIN homes h USING (user_id) JOIN zones z ON z.zone_id = h.home_zone_id
