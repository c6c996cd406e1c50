-- Each model table's row count against the expected count.
WITH c AS (
  SELECT 0 AS o, 'region' AS table_name, CAST(19 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM regions) AS BIGINT) AS actual
  UNION ALL SELECT 1 AS o, 'departement' AS table_name, CAST(109 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM departement) AS BIGINT) AS actual
  UNION ALL SELECT 2 AS o, 'commune' AS table_name, CAST(38916 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM commune) AS BIGINT) AS actual
  UNION ALL SELECT 3 AS o, 'population_commune' AS table_name, CAST(34991 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM population_commune) AS BIGINT) AS actual
  UNION ALL SELECT 4 AS o, 'type_local' AS table_name, CAST(2 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM type_local) AS BIGINT) AS actual
  UNION ALL SELECT 5 AS o, 'bien' AS table_name, CAST(34169 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM bien) AS BIGINT) AS actual
  UNION ALL SELECT 6 AS o, 'vente' AS table_name, CAST(34169 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM vente) AS BIGINT) AS actual
)
SELECT table_name, expected, actual, CASE WHEN actual = expected THEN 'OK' ELSE 'FAIL' END AS status FROM c ORDER BY o
