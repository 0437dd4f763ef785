WITH c AS (SELECT p.category, CAST(year(g.timestamp) AS INTEGER) AS post_year, count(*) AS posts
           FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
           WHERE g.timestamp IS NOT NULL GROUP BY 1, 2)
SELECT c.category, c.post_year, c.posts, coalesce(q.posts, 0) AS prev_posts, c.posts - coalesce(q.posts, 0) AS change
FROM c LEFT JOIN c q ON c.category IS NOT DISTINCT FROM q.category AND q.post_year = c.post_year - 1
