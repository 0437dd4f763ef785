SELECT save_location, count(*) AS posts FROM clean_pin GROUP BY 1
