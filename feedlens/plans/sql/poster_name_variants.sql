SELECT poster_key, count(DISTINCT poster_name) AS variants, count(*) AS rows
FROM (SELECT poster_name,
             lower(regexp_replace(regexp_replace(poster_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                  '[ \t\n\r\f\v]+', ' ', 'g')) AS poster_key
      FROM clean_pin WHERE poster_name IS NOT NULL)
GROUP BY poster_key HAVING count(DISTINCT poster_name) >= 2
