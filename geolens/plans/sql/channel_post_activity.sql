SELECT channel_id, date_trunc('week', CAST(ts AS DATE))::DATE AS week, count(*) AS posts, count(DISTINCT user_id) AS posters
FROM ev WHERE event_type = 'message' AND channel_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
