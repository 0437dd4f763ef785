SELECT category_key, count(DISTINCT category) AS variants, count(*) AS rows
FROM (SELECT category,
             lower(regexp_replace(regexp_replace(category, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                  '[ \t\n\r\f\v]+', ' ', 'g')) AS category_key
      FROM clean_pin WHERE category IS NOT NULL)
GROUP BY category_key HAVING count(DISTINCT category) >= 2
