SELECT lower(regexp_replace(regexp_replace(g.country, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                            '[ \t\n\r\f\v]+', ' ', 'g')) AS country_key,
       lower(regexp_replace(regexp_replace(p.category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                            '[ \t\n\r\f\v]+', ' ', 'g')) AS category_key,
       count(*) AS category_count
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind
GROUP BY 1, 2
ORDER BY country_key DESC NULLS LAST, category_count DESC
