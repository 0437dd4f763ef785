-- Clean pins: sentinel cells to NULL, compact follower counts parsed exactly, save path extracted.
SELECT CAST(index AS INTEGER) AS ind, n_unique_id AS unique_id, n_title AS title, n_description AS description,
       parsed_follower_count AS follower_count, n_poster_name AS poster_name, n_tag_list AS tag_list,
       n_is_image_or_video AS is_image_or_video, n_image_src AS image_src, save_path AS save_location,
       n_category AS category
FROM pin_parsed
