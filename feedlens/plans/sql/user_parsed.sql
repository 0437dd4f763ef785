-- Raw users plus the strictly parsed UTC join time.
SELECT *, CASE WHEN regexp_matches(date_joined, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$')
               THEN TRY_CAST(replace(date_joined, 'T', ' ') AS TIMESTAMP) END AS parsed_date_joined
FROM user_raw
