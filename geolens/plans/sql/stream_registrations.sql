SELECT user_id, ts, zone_id FROM regs
