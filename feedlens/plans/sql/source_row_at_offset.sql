SELECT * FROM pin_source ORDER BY index LIMIT 3 OFFSET 1000
