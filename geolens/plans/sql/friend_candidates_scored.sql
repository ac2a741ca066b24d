SELECT user_left, user_right, shared_channels, distance_km, zone_id FROM pair_dist WHERE distance_km <= 30
