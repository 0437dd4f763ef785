-- Raw locations plus the strictly parsed UTC timestamp.
SELECT *, CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$')
               THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS parsed_timestamp
FROM geo_raw
