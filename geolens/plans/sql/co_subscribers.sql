SELECT user_left, user_right FROM cosub
