SELECT zone_id, count(*) AS visits, count(DISTINCT user_id) AS visitors,
       avg(active_dates) AS mean_active_dates, count(*) FILTER (WHERE active_dates >= 28) AS long_stays
FROM visits GROUP BY zone_id
