WITH g AS (
    SELECT user_id, ts, message_id, zone_id,
           CASE WHEN date_diff('microsecond', lag(ts) OVER w, ts) <= 30 * 60 * 1000000 THEN 0 ELSE 1 END AS new_session
    FROM located
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
), per_session AS (
    SELECT user_id, session_no,
           arg_min(zone_id, (ts, message_id IS NULL, message_id, zone_id)) AS zone_id,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS messages
    FROM s GROUP BY user_id, session_no
)
SELECT zone_id, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(date_diff('microsecond', start_ts, end_ts) / 60000000.0) AS mean_minutes,
       avg(messages) AS mean_messages
FROM per_session GROUP BY zone_id
