SELECT l.user_id, l.city AS act_city, timezone('Australia/Sydney', l.ts AT TIME ZONE 'UTC') AS local_time,
       h.home_city, t.travel_count, t.travel_array
FROM latest_located l
LEFT JOIN homes h USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS travel_count, list(city ORDER BY visit_no) AS travel_array
           FROM visits GROUP BY user_id) t USING (user_id)
