SELECT 'pin' AS entity, partition, count(*) AS rows, count(DISTINCT index) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pin_feed x WHERE x.partition = f.partition)) AS duplicate_rows
FROM pin_feed f GROUP BY partition
UNION ALL
SELECT 'geo', partition, count(*), count(DISTINCT ind),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_feed x WHERE x.partition = f.partition))
FROM geo_feed f GROUP BY partition
UNION ALL
SELECT 'user', partition, count(*), count(DISTINCT ind),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_feed x WHERE x.partition = f.partition))
FROM user_feed f GROUP BY partition
