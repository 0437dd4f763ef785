WITH gs AS (SELECT ind, CASE WHEN microsecond(timestamp) % 1000000 = 0 THEN strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
                              ELSE strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp,
                   latitude, longitude, country FROM geo_source),
     us AS (SELECT ind, first_name, last_name, age,
                   CASE WHEN microsecond(date_joined) % 1000000 = 0 THEN strftime(date_joined, '%Y-%m-%dT%H:%M:%S')
                        ELSE strftime(date_joined, '%Y-%m-%dT%H:%M:%S.%f') END AS date_joined FROM user_source)
SELECT 'pin' AS entity, status, count(*) AS rows FROM (
  SELECT CASE WHEN s.index IS NULL THEN 'no_source'
              WHEN f.unique_id IS NOT DISTINCT FROM s.unique_id AND f.title IS NOT DISTINCT FROM s.title
               AND f.description IS NOT DISTINCT FROM s.description AND f.poster_name IS NOT DISTINCT FROM s.poster_name
               AND f.follower_count IS NOT DISTINCT FROM s.follower_count AND f.tag_list IS NOT DISTINCT FROM s.tag_list
               AND f.is_image_or_video IS NOT DISTINCT FROM s.is_image_or_video
               AND f.image_src IS NOT DISTINCT FROM s.image_src AND f.downloaded IS NOT DISTINCT FROM s.downloaded
               AND f.save_location IS NOT DISTINCT FROM s.save_location AND f.category IS NOT DISTINCT FROM s.category
              THEN 'match' ELSE 'differs' END AS status
  FROM pin_feed f LEFT JOIN pin_source s ON f.index = s.index) GROUP BY status
UNION ALL
SELECT 'geo', status, count(*) FROM (
  SELECT CASE WHEN s.ind IS NULL THEN 'no_source'
              WHEN f.timestamp IS NOT DISTINCT FROM s.timestamp AND f.latitude IS NOT DISTINCT FROM s.latitude
               AND f.longitude IS NOT DISTINCT FROM s.longitude AND f.country IS NOT DISTINCT FROM s.country
              THEN 'match' ELSE 'differs' END AS status
  FROM geo_feed f LEFT JOIN gs s ON f.ind = s.ind) GROUP BY status
UNION ALL
SELECT 'user', status, count(*) FROM (
  SELECT CASE WHEN s.ind IS NULL THEN 'no_source'
              WHEN f.first_name IS NOT DISTINCT FROM s.first_name AND f.last_name IS NOT DISTINCT FROM s.last_name
               AND f.age IS NOT DISTINCT FROM s.age AND f.date_joined IS NOT DISTINCT FROM s.date_joined
              THEN 'match' ELSE 'differs' END AS status
  FROM user_feed f LEFT JOIN us s ON f.ind = s.ind) GROUP BY status
