SELECT g.country, p.poster_name, CAST(sum(p.follower_count) AS BIGINT) AS follower_count
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind
GROUP BY g.country, p.poster_name
ORDER BY follower_count DESC NULLS LAST
