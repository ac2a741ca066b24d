SELECT message_id, user_id, ts, lat, lon, zone_id, city, distance_km FROM zev WHERE event_type = 'message'
