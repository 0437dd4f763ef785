SELECT country, category, category_count,
       CAST(category_count AS DOUBLE) / sum(category_count) OVER (PARTITION BY country) AS share
FROM (SELECT g.country, p.category, count(*) AS category_count
      FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind GROUP BY 1, 2)
