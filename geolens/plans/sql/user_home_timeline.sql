SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY visit_no) AS INTEGER) AS home_no,
       zone_id, city, first_date, last_date, active_dates
FROM visits WHERE active_dates >= 28
