-- Clean users: names joined by two spaces (NULL if either is NULL), join time parsed as UTC.
SELECT CAST(ind AS INTEGER) AS ind, first_name || '  ' || last_name AS user_name, CAST(age AS INTEGER) AS age,
       parsed_date_joined AS date_joined
FROM user_parsed
