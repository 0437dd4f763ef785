SELECT country, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid_rows,
       min(latitude) FILTER (WHERE ok) AS min_lat, max(latitude) FILTER (WHERE ok) AS max_lat,
       min(longitude) FILTER (WHERE ok) AS min_lon, max(longitude) FILTER (WHERE ok) AS max_lon
FROM (SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS ok FROM geo_feed)
GROUP BY 1
