SELECT user_left, CAST(rank AS INTEGER) AS rank, user_right, shared_channels, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY user_left ORDER BY shared_channels DESC, distance_km, user_right) AS rank
    FROM pair_dist WHERE distance_km <= 30) WHERE rank <= 5
