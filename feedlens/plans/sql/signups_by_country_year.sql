SELECT g.country, CAST(year(u.date_joined) AS INTEGER) AS join_year,
       CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END AS age_group,
       count(*) AS signups
FROM clean_user u LEFT JOIN clean_geo g ON u.ind = g.ind
WHERE u.date_joined IS NOT NULL
GROUP BY 1, 2, 3
