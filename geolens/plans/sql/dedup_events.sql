SELECT event.message_id, event.message_from, event.message_to, event.message_channel_to, event.message_ts,
       event.datetime, event.reaction_from, event."user", event.subscription_channel, event.message,
       event_type, lat, lon, min(date) AS date, count(*) AS copies
FROM geo_events
GROUP BY event, event_type, lat, lon
