WITH flags AS (
  SELECT index IS NULL AS null_index,
         coalesce(unique_id = 'User Info Error' OR title = 'User Info Error' OR description = 'User Info Error'
                  OR poster_name = 'User Info Error' OR follower_count = 'User Info Error'
                  OR tag_list = 'User Info Error' OR is_image_or_video = 'User Info Error'
                  OR image_src = 'User Info Error' OR save_location = 'User Info Error'
                  OR category = 'User Info Error', false) AS sentinel,
         follower_count IS NOT NULL AND follower_count <> 'User Info Error'
           AND parsed_follower_count IS NULL AS bad_follower_count,
         category IS NULL OR category = 'User Info Error' AS missing_category,
         title IS NULL OR regexp_replace(title, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' AS empty_title,
         save_location IS NULL OR strpos(save_location, '/') = 0 AS no_save_path
  FROM pin_parsed),
dups AS (SELECT coalesce(sum(k - 1), 0) AS d FROM (SELECT *, count(*) AS k FROM pin_feed GROUP BY ALL)),
tot AS (SELECT count(*) AS n FROM pin_feed)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows, (SELECT n FROM tot) AS total_rows FROM (
  SELECT 'null_index' AS rule, count(*) FILTER (WHERE null_index) AS failing_rows FROM flags
  UNION ALL SELECT 'sentinel', count(*) FILTER (WHERE sentinel) FROM flags
  UNION ALL SELECT 'bad_follower_count', count(*) FILTER (WHERE bad_follower_count) FROM flags
  UNION ALL SELECT 'missing_category', count(*) FILTER (WHERE missing_category) FROM flags
  UNION ALL SELECT 'empty_title', count(*) FILTER (WHERE empty_title) FROM flags
  UNION ALL SELECT 'no_save_path', count(*) FILTER (WHERE no_save_path) FROM flags
  UNION ALL SELECT 'duplicate_row', (SELECT d FROM dups))
