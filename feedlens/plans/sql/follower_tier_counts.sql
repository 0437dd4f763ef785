SELECT CASE WHEN follower_count IS NULL THEN 'unknown' WHEN follower_count < 1000 THEN '<1k'
            WHEN follower_count < 10000 THEN '1k-10k' WHEN follower_count < 100000 THEN '10k-100k'
            WHEN follower_count < 1000000 THEN '100k-1M' ELSE '1M+' END AS tier,
       count(*) AS pins
FROM clean_pin GROUP BY 1
