SELECT * FROM clean_pin
WHERE ind IS NULL OR ind NOT IN (SELECT ind FROM clean_user WHERE age < 18 AND ind IS NOT NULL)
