WITH d AS (
    SELECT DISTINCT user_id AS src, message_to AS dst FROM ev
    WHERE event_type = 'message' AND message_to IS NOT NULL AND user_id IS NOT NULL AND user_id <> message_to
), s AS (SELECT src AS user_id, dst AS other, 1 AS out FROM d UNION ALL SELECT dst, src, 0 FROM d)
SELECT user_id, count(*) FILTER (WHERE out = 1) AS sent_to, count(*) FILTER (WHERE out = 0) AS received_from,
       count(DISTINCT other) AS contacts
FROM s GROUP BY user_id
