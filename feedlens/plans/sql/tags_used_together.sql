WITH pins AS (SELECT row_number() OVER () AS i, string_split(tag_list, ',') AS pieces
              FROM pin_source WHERE tag_list <> 'User Info Error'),
tagged AS (SELECT DISTINCT i, regexp_replace(unnest(pieces), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS tag FROM pins),
one AS (SELECT * FROM tagged WHERE tag <> ''),
n AS (SELECT tag, count(*) AS pins FROM one GROUP BY tag),
total AS (SELECT count(DISTINCT i) AS n FROM one)
SELECT a.tag, b.tag, count(*), count(*) / any_value(t.n), count(*) * any_value(t.n) / (any_value(x.pins) * any_value(y.pins))
FROM one a JOIN one b ON a.i = b.i AND a.tag < b.tag JOIN n x ON x.tag = a.tag JOIN n y ON y.tag = b.tag, total t
GROUP BY a.tag, b.tag
