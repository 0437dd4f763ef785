SELECT country, category, category_count FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r
  FROM (SELECT g.country, p.category, count(*) AS category_count
        FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind
        GROUP BY g.country, p.category))
WHERE r <= 1
