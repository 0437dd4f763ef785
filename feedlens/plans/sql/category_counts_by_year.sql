SELECT CAST(year(g.timestamp) AS INTEGER) AS post_year, p.category, count(*) AS category_count
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind
WHERE year(g.timestamp) BETWEEN 2018 AND 2022
GROUP BY 1, 2
ORDER BY post_year DESC, category_count DESC
