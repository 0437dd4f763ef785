SELECT * FROM clean_user
