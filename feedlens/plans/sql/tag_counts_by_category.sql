SELECT category, tag, count(*) AS tag_count
FROM (SELECT category,
             regexp_replace(unnest(string_split(tag_list, ',')), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS tag
      FROM clean_pin WHERE tag_list IS NOT NULL)
WHERE tag <> ''
GROUP BY 1, 2
