SELECT user_id, max(ts) AS last_ts,
       CAST(DATE '2024-02-01' - CAST(max(ts) AS DATE) AS INTEGER) AS idle_days
FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
HAVING max(ts) < TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 30 DAY
