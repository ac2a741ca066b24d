WITH raw AS (
    SELECT date, lat, lon,
           coalesce(event_type IN ('message', 'reaction', 'subscription'), false) AS known,
           CASE WHEN event_type = 'reaction' THEN event.reaction_from
                WHEN event_type = 'subscription' THEN
                    CASE WHEN regexp_matches(regexp_replace(event."user", '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                         THEN TRY_CAST(regexp_replace(event."user", '^\s+|\s+$', '', 'g') AS BIGINT) END
                ELSE event.message_from END AS user_id,
           CASE WHEN event_type IN ('reaction', 'subscription') OR event.message_channel_to IS NOT NULL
                THEN event.datetime ELSE event.message_ts END AS ts
    FROM geo_events
), d AS (
    SELECT date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT event, event_type, lat, lon, date FROM geo_events) GROUP BY date
)
SELECT r.date, count(*) AS rows, count(*) - min(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE known AND ts IS NOT NULL AND CAST(ts AS DATE) < r.date) AS late_rows,
       count(*) FILTER (WHERE NOT known) AS untyped_rows,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS unlocated_rows,
       count(*) FILTER (WHERE known AND user_id IS NULL) AS no_user_rows,
       count(*) FILTER (WHERE known AND ts IS NULL) AS no_time_rows
FROM raw r JOIN d USING (date)
GROUP BY r.date
