SELECT category, CAST(median(follower_count) AS DOUBLE) AS median_follower_count FROM clean_pin GROUP BY 1
