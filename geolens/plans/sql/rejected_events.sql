SELECT * FROM (
    SELECT event.message_id, event.message_from, event.message_to, event.message_channel_to, event.message_ts,
           event.datetime, event.reaction_from, event."user", event.subscription_channel, event.message,
           event_type, lat, lon, date,
           CASE WHEN NOT coalesce(event_type IN ('message', 'reaction', 'subscription'), false) THEN 'unknown_type'
                WHEN (CASE WHEN event_type = 'reaction' THEN event.reaction_from
                           WHEN event_type = 'subscription' THEN
                               CASE WHEN regexp_matches(regexp_replace(event."user", '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                                    THEN TRY_CAST(regexp_replace(event."user", '^\s+|\s+$', '', 'g') AS BIGINT) END
                           ELSE event.message_from END) IS NULL THEN 'no_user'
                WHEN (CASE WHEN event_type IN ('reaction', 'subscription') OR event.message_channel_to IS NOT NULL
                           THEN event.datetime ELSE event.message_ts END) IS NULL THEN 'no_time'
           END AS reason
    FROM geo_events)
WHERE reason IS NOT NULL
