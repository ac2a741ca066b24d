WITH both_logs AS (
    SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_update
), timed AS (
    SELECT date,
           CASE WHEN event_type IN ('reaction', 'subscription') OR event.message_channel_to IS NOT NULL
                THEN event.datetime ELSE event.message_ts END AS ts
    FROM both_logs
    WHERE event_type IN ('message', 'reaction', 'subscription')
)
SELECT date, CAST(date - CAST(ts AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM timed
WHERE ts IS NOT NULL AND date - CAST(ts AS DATE) >= 1
GROUP BY ALL
