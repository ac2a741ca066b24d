SELECT * FROM (
    SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
    FROM zones a CROSS JOIN zones b WHERE a.zone_id <> b.zone_id)
WHERE distance_km <= 30
