SELECT user_id, visit_no, zone_id, city, first_date, last_date, active_dates FROM visits
