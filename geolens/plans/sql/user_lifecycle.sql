SELECT user_id,
       arg_min(ts, (ts, event_type, message_id IS NULL, message_id)) AS first_ts,
       arg_min(event_type, (ts, event_type, message_id IS NULL, message_id)) AS first_type,
       arg_max(ts, (ts, event_type, message_id IS NULL, message_id)) AS last_ts,
       arg_max(event_type, (ts, event_type, message_id IS NULL, message_id)) AS last_type,
       count(*) AS events, count(DISTINCT CAST(ts AS DATE)) AS active_dates
FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
