SELECT user_id, home_zone_id, home_city, stay_dates FROM homes
