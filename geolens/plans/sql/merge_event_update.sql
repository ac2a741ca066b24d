WITH both_logs AS (
    SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_update
), keyed AS (
    SELECT *, min(date) OVER (PARTITION BY event.message_id) AS first_date
    FROM both_logs WHERE event.message_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event.message_id
        ORDER BY date DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, event.message DESC NULLS LAST,
                 event.message_from DESC NULLS LAST, event.message_to DESC NULLS LAST,
                 event.message_channel_to DESC NULLS LAST, event.message_ts DESC NULLS LAST,
                 event.datetime DESC NULLS LAST, event.reaction_from DESC NULLS LAST,
                 event."user" DESC NULLS LAST, event.subscription_channel DESC NULLS LAST,
                 event_type DESC NULLS LAST) = 1
), kept AS (
    SELECT event, event_type, lat, lon, first_date AS date FROM keyed
    UNION ALL
    SELECT event, event_type, lat, lon, min(date) FROM both_logs
    WHERE event.message_id IS NULL GROUP BY event, event_type, lat, lon
)
SELECT event.message_id, event.message_from, event.message_to, event.message_channel_to, event.message_ts,
       event.datetime, event.reaction_from, event."user", event.subscription_channel, event.message,
       event_type, lat, lon, date
FROM kept
