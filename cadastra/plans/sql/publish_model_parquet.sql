-- Rows of each published model table.
SELECT 'region' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM regions
UNION ALL SELECT 'departement', CAST(COUNT(*) AS BIGINT) FROM departement
UNION ALL SELECT 'commune', CAST(COUNT(*) AS BIGINT) FROM commune
UNION ALL SELECT 'population_commune', CAST(COUNT(*) AS BIGINT) FROM population_commune
UNION ALL SELECT 'type_local', CAST(COUNT(*) AS BIGINT) FROM type_local
UNION ALL SELECT 'bien', CAST(COUNT(*) AS BIGINT) FROM bien
UNION ALL SELECT 'vente', CAST(COUNT(*) AS BIGINT) FROM vente
