SELECT poster_name, count(*) AS posts, count(DISTINCT unique_id) AS distinct_pins,
       count(DISTINCT category) AS categories, max(follower_count) AS max_follower_count,
       CAST(count(*) FILTER (WHERE is_image_or_video = 'video') AS DOUBLE) / count(*) AS video_share
FROM clean_pin WHERE poster_name IS NOT NULL GROUP BY 1
