WITH pins AS (
  SELECT row_number() OVER () AS i, lower(category) AS category,
         lower(concat_ws(' ', nullif(title, 'User Info Error'), nullif(description, 'User Info Error'))) AS text
  FROM pin_archive WHERE category <> 'User Info Error'),
words AS (SELECT DISTINCT i, category, unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS word FROM pins),
counts AS (SELECT category, word, count(*) AS pins FROM words WHERE word <> '' GROUP BY ALL),
scored AS (
  SELECT category, word, pins,
         pins / own * ln((pins / own) / (sum(pins) OVER (PARTITION BY word) / (SELECT count(*) FROM pins))) AS score
  FROM counts JOIN (SELECT category, count(*) AS own FROM pins GROUP BY category) USING (category))
SELECT category, word, pins, score, rank() OVER (PARTITION BY category ORDER BY round(score, 12) DESC) AS rank
FROM scored QUALIFY rank <= 20
