SELECT l.user_id, l.city AS act_city, h.home_city, l.ts AS last_ts
FROM latest_located l JOIN homes h USING (user_id) WHERE l.zone_id <> h.home_zone_id
