-- Child rows without a parent per relation.
WITH r AS (
  SELECT 0 AS o, 'departement.code_region -> region.code_region' AS check_name, CAST((SELECT COUNT(*) FROM departement c WHERE c.code_region IS NULL OR NOT EXISTS (SELECT 1 FROM regions p WHERE p.code_region = c.code_region)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_region) FROM departement c WHERE c.code_region IS NOT NULL AND c.code_region <> '' AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.code_region = c.code_region)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 1 AS o, 'commune.code_departement -> departement.code_departement' AS check_name, CAST((SELECT COUNT(*) FROM commune c WHERE c.code_departement IS NULL OR NOT EXISTS (SELECT 1 FROM departement p WHERE p.code_departement = c.code_departement)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_departement) FROM commune c WHERE c.code_departement IS NOT NULL AND c.code_departement <> '' AND NOT EXISTS (SELECT 1 FROM departement p WHERE p.code_departement = c.code_departement)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 2 AS o, 'population_commune.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM population_commune c WHERE c.id_commune IS NULL OR NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM population_commune c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 3 AS o, 'bien.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.id_commune IS NULL OR NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM bien c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 4 AS o, 'bien.code_type_local -> type_local.code_type_local' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.code_type_local IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_local p WHERE p.code_type_local = c.code_type_local)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_type_local) FROM bien c WHERE c.code_type_local IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_local p WHERE p.code_type_local = c.code_type_local)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 5 AS o, 'vente.id_bien -> bien.id_bien' AS check_name, CAST((SELECT COUNT(*) FROM vente c WHERE c.id_bien IS NULL OR NOT EXISTS (SELECT 1 FROM bien p WHERE p.id_bien = c.id_bien)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_bien) FROM vente c WHERE c.id_bien IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bien p WHERE p.id_bien = c.id_bien)) AS BIGINT) AS orphan_values
)
SELECT check_name, orphan_rows, CASE WHEN orphan_rows = 0 THEN 'OK' ELSE 'FAIL' END AS statut FROM r ORDER BY o
