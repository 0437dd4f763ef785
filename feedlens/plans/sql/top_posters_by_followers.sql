SELECT * FROM (
  SELECT poster_name, max_follower_count, posts,
         CAST(rank() OVER (ORDER BY max_follower_count DESC) AS INTEGER) AS rank
  FROM (SELECT poster_name, max(follower_count) AS max_follower_count, count(*) AS posts
        FROM clean_pin WHERE poster_name IS NOT NULL GROUP BY 1)
  WHERE max_follower_count IS NOT NULL)
WHERE rank <= 100
