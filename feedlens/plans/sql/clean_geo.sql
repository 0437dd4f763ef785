-- Clean locations: coordinates packed, ISO timestamp text parsed strictly as UTC.
SELECT CAST(ind AS INTEGER) AS ind, country, [latitude, longitude] AS coordinates, parsed_timestamp AS timestamp
FROM geo_parsed
