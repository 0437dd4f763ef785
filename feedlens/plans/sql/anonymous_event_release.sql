WITH events AS (
  SELECT p.ind, g.country, CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
                                WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END AS age_group,
         CAST(year(u.date_joined) AS INTEGER) AS join_year, p.category
  FROM clean_pin p JOIN clean_user u ON p.ind = u.ind LEFT JOIN clean_geo g ON p.ind = g.ind),
common AS (SELECT country, age_group, join_year FROM events GROUP BY ALL HAVING count(DISTINCT ind) >= 5)
SELECT e.country, e.age_group, e.join_year, e.category
FROM events e JOIN common c ON e.country IS NOT DISTINCT FROM c.country AND e.age_group = c.age_group
                           AND e.join_year IS NOT DISTINCT FROM c.join_year
