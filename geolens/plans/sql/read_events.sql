SELECT event_type, user_id, ts, message_id, message_to, channel_id, lat, lon, date FROM ev
