SELECT index, unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location, category, partition, reason
FROM (SELECT *, CASE WHEN index IS NULL THEN 'null_index'
                     WHEN follower_count IS NOT NULL AND follower_count <> 'User Info Error'
                          AND parsed_follower_count IS NULL THEN 'bad_follower_count'
                     WHEN category IS NULL OR category = 'User Info Error' THEN 'missing_category' END AS reason
      FROM pin_parsed)
WHERE reason IS NOT NULL
