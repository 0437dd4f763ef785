SELECT p.category,
       CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END AS age_group,
       count(*) AS category_count
FROM clean_pin p LEFT JOIN clean_user u ON p.ind = u.ind
GROUP BY 1, 2
ORDER BY age_group DESC, category_count DESC
