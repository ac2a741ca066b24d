SELECT user_lo, user_hi FROM contacts
