SELECT user_id, zone_id, count(DISTINCT CAST(ts AS DATE)) AS active_dates,
       min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date
FROM located GROUP BY ALL
