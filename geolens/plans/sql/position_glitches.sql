WITH m AS (SELECT DISTINCT user_id, ts, message_id, lat, lon FROM located),
p AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, message_id NULLS LAST, lat, lon) AS n FROM m
), d AS (
    SELECT b.*,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS ab, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(c.lat) - radians(b.lat)) / 2), 2)
        + cos(radians(b.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(b.lon)) / 2), 2)))) AS bc, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(c.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(a.lon)) / 2), 2)))) AS ac,
           epoch_us(b.ts) - epoch_us(a.ts) AS t_ab, epoch_us(c.ts) - epoch_us(b.ts) AS t_bc
    FROM p b JOIN p a ON a.user_id = b.user_id AND a.n = b.n - 1 JOIN p c ON c.user_id = b.user_id AND c.n = b.n + 1
)
SELECT user_id, ts, message_id, lat, lon, ab AS km_from_previous, bc AS km_to_next FROM d
WHERE ab > 100 AND ab > 1000 * (t_ab / 3.6e9) AND bc > 100 AND bc > 1000 * (t_bc / 3.6e9)
  AND NOT (ac > 100 AND ac > 1000 * ((t_ab + t_bc) / 3.6e9))
