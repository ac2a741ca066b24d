SELECT user_id, date, zone_id, first_ts, messages FROM day_cities
