SELECT user_id, lat, lon, zone_id, ts FROM positions
