WITH p AS (SELECT index AS ind, count(*) AS rows FROM pin_feed WHERE index IS NOT NULL GROUP BY 1),
     g AS (SELECT ind, count(*) AS rows FROM geo_feed WHERE ind IS NOT NULL GROUP BY 1),
     u AS (SELECT ind, count(*) AS rows FROM user_feed WHERE ind IS NOT NULL GROUP BY 1)
SELECT 'pin' AS entity, 'geo' AS missing, ind, rows FROM p WHERE ind NOT IN (SELECT ind FROM g)
UNION ALL SELECT 'pin', 'user', ind, rows FROM p WHERE ind NOT IN (SELECT ind FROM u)
UNION ALL SELECT 'geo', 'pin', ind, rows FROM g WHERE ind NOT IN (SELECT ind FROM p)
UNION ALL SELECT 'user', 'pin', ind, rows FROM u WHERE ind NOT IN (SELECT ind FROM p)
