SELECT user_id, ts, zone_id, week, month FROM regs
