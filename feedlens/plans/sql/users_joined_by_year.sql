SELECT CAST(year(date_joined) AS INTEGER) AS date_joined, count(*) AS number_users_joined
FROM clean_user
WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
ORDER BY 1
