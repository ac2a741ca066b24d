SELECT home_zone_id AS zone_id, min(home_city) AS city, count(*) AS residents FROM homes GROUP BY 1
