SELECT 'pin' AS entity, count(*) AS source_rows,
       count(*) FILTER (WHERE index IN (SELECT index FROM pin_feed WHERE index IS NOT NULL)) AS landed_keys,
       CAST(landed_keys AS DOUBLE) / source_rows AS coverage
FROM pin_source
UNION ALL
SELECT 'geo', count(*), count(*) FILTER (WHERE ind IN (SELECT ind FROM geo_feed WHERE ind IS NOT NULL)),
       CAST(count(*) FILTER (WHERE ind IN (SELECT ind FROM geo_feed WHERE ind IS NOT NULL)) AS DOUBLE) / count(*)
FROM geo_source
UNION ALL
SELECT 'user', count(*), count(*) FILTER (WHERE ind IN (SELECT ind FROM user_feed WHERE ind IS NOT NULL)),
       CAST(count(*) FILTER (WHERE ind IN (SELECT ind FROM user_feed WHERE ind IS NOT NULL)) AS DOUBLE) / count(*)
FROM user_source
