SELECT CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END AS age_group,
       CAST(median(p.follower_count) AS DOUBLE) AS median_follower_count
FROM clean_pin p LEFT JOIN clean_user u ON p.ind = u.ind
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1
