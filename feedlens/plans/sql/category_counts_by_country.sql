SELECT g.country, p.category, count(*) AS category_count
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind
GROUP BY g.country, p.category
ORDER BY g.country DESC NULLS LAST, category_count DESC
