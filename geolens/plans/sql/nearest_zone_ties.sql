WITH d AS (
    SELECT e.rid, z.zone_id, z.city,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(z.lat) - radians(e.lat)) / 2), 2)
               + cos(radians(e.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(e.lon)) / 2), 2)))) AS distance_km
    FROM ev e CROSS JOIN zones z
    WHERE e.event_type = 'message' AND e.lat IS NOT NULL AND e.lon IS NOT NULL
), tied AS (
    SELECT * FROM d QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY rid) + 1e-9
)
SELECT e.message_id, e.user_id, e.ts, e.lat, e.lon, t.zone_id, t.city, t.distance_km
FROM ev e LEFT JOIN tied t USING (rid)
WHERE e.event_type = 'message'
