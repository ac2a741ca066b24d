SELECT user_id, count(*) AS travel_count, list(city ORDER BY visit_no) AS travel_array
FROM visits GROUP BY user_id
