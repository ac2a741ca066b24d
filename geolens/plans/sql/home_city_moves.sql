SELECT * FROM (
    SELECT user_id, visit_no AS to_visit_no,
           lag(zone_id) OVER (PARTITION BY user_id ORDER BY visit_no) AS from_zone_id,
           zone_id AS to_zone_id, first_date AS moved_on
    FROM visits WHERE active_dates >= 28)
WHERE from_zone_id IS NOT NULL AND from_zone_id <> to_zone_id
