-- Raw pins plus their cleaned values (n_*: sentinel cells made NULL), the exactly
-- parsed compact follower count and the extracted save path.
SELECT *,
       TRY_CAST(CASE WHEN NOT fc_ok THEN NULL WHEN sgn <> '-' THEN mag
                     WHEN regexp_matches(behind, '[1-9]') THEN -mag - 1
                     ELSE -mag END AS INTEGER) AS parsed_follower_count,
       CASE WHEN n_save_location IS NULL THEN NULL
            ELSE coalesce(regexp_extract(n_save_location, '/[^ \t\n\r\f\v]+', 0), '') END AS save_path
FROM (
  SELECT *, TRY_CAST(whole || CASE suffix WHEN 'k' THEN rpad(frac, 3, '0') WHEN 'M' THEN rpad(frac, 6, '0') ELSE '' END
                     AS DECIMAL(38, 0)) AS mag,
         CASE suffix WHEN 'k' THEN substring(frac, 4) WHEN 'M' THEN substring(frac, 7) ELSE frac END AS behind
  FROM (
    SELECT *, regexp_extract(fc, '^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$', 1) AS sgn,
              regexp_extract(fc, '^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$', 2) AS whole,
              regexp_extract(fc, '^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$', 3) AS frac,
              regexp_extract(fc, '^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$', 4) AS suffix,
              coalesce(regexp_matches(fc, '^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$'), false) AS fc_ok
    FROM (
      SELECT *,
             nullif(unique_id, 'User Info Error') AS n_unique_id,
             nullif(title, 'User Info Error') AS n_title,
             nullif(description, 'User Info Error') AS n_description,
             nullif(poster_name, 'User Info Error') AS n_poster_name,
             regexp_replace(nullif(follower_count, 'User Info Error'), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS fc,
             nullif(tag_list, 'User Info Error') AS n_tag_list,
             nullif(is_image_or_video, 'User Info Error') AS n_is_image_or_video,
             nullif(image_src, 'User Info Error') AS n_image_src,
             nullif(save_location, 'User Info Error') AS n_save_location,
             nullif(category, 'User Info Error') AS n_category
      FROM pin_raw)))
