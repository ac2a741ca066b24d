SELECT 'user' AS mart, count(*) AS rows FROM latest_located
UNION ALL
SELECT 'zone', count(*) FROM (
    SELECT DISTINCT date_trunc('month', CAST(ts AS DATE)), date_trunc('week', CAST(ts AS DATE)), zone_id FROM timed_zoned)
UNION ALL
SELECT 'friend', count(*) FROM pair_dist WHERE distance_km <= 30
