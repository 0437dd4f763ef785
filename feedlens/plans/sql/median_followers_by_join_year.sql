SELECT CAST(year(u.date_joined) AS INTEGER) AS date_joined,
       CAST(median(p.follower_count) AS DOUBLE) AS median_follower_count
FROM clean_pin p LEFT JOIN clean_user u ON p.ind = u.ind
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
