SELECT * FROM clean_geo
