-- Shared definitions for the plain SQL of the jobs (DuckDB dialect):
-- valid zones, canonical events with a row id, the nearest zone of every
-- message by brute force (every message against every zone, ranked), and
-- located messages.
zones AS MATERIALIZED (
    SELECT TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS INTEGER) AS zone_id,
           city,
           CAST(regexp_extract(lat, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS lat,
           CAST(regexp_extract(lng, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS lon,
           timezone
    FROM geo_zones
    WHERE regexp_matches(lat, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
      AND regexp_matches(lng, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
),
ev AS MATERIALIZED (
    SELECT row_number() OVER () AS rid,
           event_type,
           CASE WHEN event_type = 'reaction' THEN event.reaction_from
                WHEN event_type = 'subscription' THEN
                    CASE WHEN regexp_matches(regexp_replace(event."user", '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                         THEN TRY_CAST(regexp_replace(event."user", '^\s+|\s+$', '', 'g') AS BIGINT) END
                ELSE event.message_from END AS user_id,
           CASE WHEN event_type IN ('reaction', 'subscription') OR event.message_channel_to IS NOT NULL
                THEN event.datetime ELSE event.message_ts END AS ts,
           CASE WHEN event_type = 'message' THEN event.message_id END AS message_id,
           CASE WHEN event_type = 'message' THEN event.message_to END AS message_to,
           CASE WHEN event_type = 'subscription' THEN event.subscription_channel
                WHEN event_type = 'message' THEN event.message_channel_to END AS channel_id,
           lat, lon, date
    FROM geo_events
    WHERE event_type IN ('message', 'reaction', 'subscription')
),
msg_zone AS MATERIALIZED (
    SELECT e.rid, z.zone_id, z.city, z.timezone,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(z.lat) - radians(e.lat)) / 2), 2)
               + cos(radians(e.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(e.lon)) / 2), 2)))) AS distance_km
    FROM ev e CROSS JOIN zones z
    WHERE e.event_type = 'message' AND e.lat IS NOT NULL AND e.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.rid ORDER BY distance_km, z.zone_id) = 1
),
zev AS MATERIALIZED (
    SELECT e.*, m.zone_id, m.city, m.timezone, m.distance_km
    FROM ev e LEFT JOIN msg_zone m USING (rid)
),
located AS MATERIALIZED (
    SELECT * FROM zev
    WHERE event_type = 'message' AND user_id IS NOT NULL AND ts IS NOT NULL
      AND lat IS NOT NULL AND lon IS NOT NULL
),
latest_located AS MATERIALIZED (
    SELECT user_id, zone_id, city, timezone, ts, lat, lon
    FROM located
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, zone_id DESC, lat DESC, lon DESC) = 1
),
day_cities AS MATERIALIZED (
    SELECT user_id, CAST(ts AS DATE) AS date, zone_id, min(city) AS city, min(ts) AS first_ts, count(*) AS messages
    FROM located GROUP BY ALL
),
visit_rows AS MATERIALIZED (
    SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY date, first_ts, zone_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM (SELECT *, CASE WHEN lag(zone_id) OVER (PARTITION BY user_id ORDER BY date, first_ts, zone_id) = zone_id
                         THEN 0 ELSE 1 END AS new_visit
          FROM day_cities)
),
visits AS MATERIALIZED (
    SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(zone_id) AS zone_id, min(city) AS city,
           min(date) AS first_date, max(date) AS last_date, count(*) AS active_dates
    FROM visit_rows GROUP BY user_id, visit_no
),
homes AS MATERIALIZED (
    SELECT user_id, zone_id AS home_zone_id, city AS home_city, active_dates AS stay_dates
    FROM visits WHERE active_dates >= 28
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visit_no DESC) = 1
),
timed_zoned AS MATERIALIZED (
    SELECT e.user_id, e.event_type, e.ts, e.message_id,
           CASE WHEN e.event_type = 'message' THEN e.zone_id ELSE l.zone_id END AS zone_id
    FROM zev e LEFT JOIN latest_located l ON e.event_type <> 'message' AND e.user_id = l.user_id
    WHERE e.ts IS NOT NULL
),
regs AS MATERIALIZED (
    SELECT user_id, ts, zone_id, date_trunc('week', CAST(ts AS DATE))::DATE AS week,
           date_trunc('month', CAST(ts AS DATE))::DATE AS month
    FROM (SELECT * FROM timed_zoned WHERE user_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_type, message_id NULLS LAST, zone_id NULLS FIRST) = 1)
    WHERE event_type = 'message'
),
subs AS MATERIALIZED (
    SELECT DISTINCT user_id, channel_id FROM ev
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL AND ts IS NOT NULL
),
contacts AS MATERIALIZED (
    SELECT DISTINCT least(user_id, message_to) AS user_lo, greatest(user_id, message_to) AS user_hi
    FROM ev WHERE event_type = 'message' AND message_to IS NOT NULL AND user_id IS NOT NULL
),
positions AS MATERIALIZED (
    SELECT user_id, lat, lon, zone_id, ts FROM zev
    WHERE event_type = 'message' AND message_to IS NOT NULL AND user_id IS NOT NULL
      AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC NULLS LAST, lat DESC, lon DESC) = 1
),
cosub AS MATERIALIZED (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
    FROM subs a JOIN subs b ON a.channel_id = b.channel_id AND a.user_id <> b.user_id
    GROUP BY ALL
),
pair_dist AS MATERIALIZED (
    SELECT c.user_left, c.user_right, c.shared_channels,
           CASE WHEN pl.zone_id = pr.zone_id THEN pl.zone_id END AS zone_id,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(pr.lat) - radians(pl.lat)) / 2), 2)
               + cos(radians(pl.lat)) * cos(radians(pr.lat)) * pow(sin((radians(pr.lon) - radians(pl.lon)) / 2), 2)))) AS distance_km
    FROM cosub c
    JOIN positions pl ON pl.user_id = c.user_left
    JOIN positions pr ON pr.user_id = c.user_right
    WHERE NOT EXISTS (SELECT 1 FROM contacts k
                      WHERE k.user_lo = least(c.user_left, c.user_right)
                        AND k.user_hi = greatest(c.user_left, c.user_right))
)
