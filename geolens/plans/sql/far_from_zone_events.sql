SELECT message_id, user_id, lat, lon, zone_id, distance_km FROM zev WHERE event_type = 'message' AND distance_km > 100
