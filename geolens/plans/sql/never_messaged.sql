SELECT user_left, user_right FROM cosub c
WHERE NOT EXISTS (SELECT 1 FROM contacts k WHERE k.user_lo = least(c.user_left, c.user_right)
                                           AND k.user_hi = greatest(c.user_left, c.user_right))
