SELECT user_id, event_type, zone_id, ts FROM timed_zoned
