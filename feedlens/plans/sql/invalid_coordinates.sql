SELECT ind, latitude, longitude, country,
       CASE WHEN lat_bad AND lon_bad THEN 'both' WHEN lat_bad THEN 'latitude' ELSE 'longitude' END AS reason
FROM (SELECT *, latitude IS NULL OR latitude NOT BETWEEN -90 AND 90 AS lat_bad,
                longitude IS NULL OR longitude NOT BETWEEN -180 AND 180 AS lon_bad FROM geo_feed)
WHERE lat_bad OR lon_bad
