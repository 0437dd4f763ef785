SELECT country_key, count(DISTINCT country) AS variants, count(*) AS rows
FROM (SELECT country,
             lower(regexp_replace(regexp_replace(country, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                  '[ \t\n\r\f\v]+', ' ', 'g')) AS country_key
      FROM clean_geo WHERE country IS NOT NULL)
GROUP BY country_key HAVING count(DISTINCT country) >= 2
