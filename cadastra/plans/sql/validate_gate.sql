-- Failed publishing rules: empty keys, repeated keys, orphan values.
WITH k AS (
  SELECT 0 AS o, * FROM (SELECT 'region' AS table_name,
    CAST((SELECT COUNT(*) FROM regions WHERE code_region IS NULL OR regexp_replace(CAST(code_region AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM regions WHERE code_region IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT code_region FROM regions GROUP BY code_region HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(code_region) - COUNT(DISTINCT code_region) FROM regions) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(code_region AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM regions GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT code_region) - (CASE WHEN COUNT(*) > COUNT(code_region) THEN 1 ELSE 0 END) FROM regions) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 1 AS o, * FROM (SELECT 'departement' AS table_name,
    CAST((SELECT COUNT(*) FROM departement WHERE code_departement IS NULL OR regexp_replace(CAST(code_departement AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM departement WHERE code_departement IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT code_departement FROM departement GROUP BY code_departement HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(code_departement) - COUNT(DISTINCT code_departement) FROM departement) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(code_departement AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM departement GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT code_departement) - (CASE WHEN COUNT(*) > COUNT(code_departement) THEN 1 ELSE 0 END) FROM departement) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 2 AS o, * FROM (SELECT 'commune' AS table_name,
    CAST((SELECT COUNT(*) FROM commune WHERE id_commune IS NULL OR regexp_replace(CAST(id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM commune WHERE id_commune IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT id_commune FROM commune GROUP BY id_commune HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(id_commune) - COUNT(DISTINCT id_commune) FROM commune) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM commune GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT id_commune) - (CASE WHEN COUNT(*) > COUNT(id_commune) THEN 1 ELSE 0 END) FROM commune) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 3 AS o, * FROM (SELECT 'population_commune' AS table_name,
    CAST((SELECT COUNT(*) FROM population_commune WHERE id_commune IS NULL OR regexp_replace(CAST(id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM population_commune WHERE id_commune IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT id_commune FROM population_commune GROUP BY id_commune HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(id_commune) - COUNT(DISTINCT id_commune) FROM population_commune) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM population_commune GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT id_commune) - (CASE WHEN COUNT(*) > COUNT(id_commune) THEN 1 ELSE 0 END) FROM population_commune) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 4 AS o, * FROM (SELECT 'type_local' AS table_name,
    CAST((SELECT COUNT(*) FROM type_local WHERE code_type_local IS NULL) AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM type_local WHERE code_type_local IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT code_type_local FROM type_local GROUP BY code_type_local HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(code_type_local) - COUNT(DISTINCT code_type_local) FROM type_local) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(code_type_local AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM type_local GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT code_type_local) - (CASE WHEN COUNT(*) > COUNT(code_type_local) THEN 1 ELSE 0 END) FROM type_local) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 5 AS o, * FROM (SELECT 'bien' AS table_name,
    CAST((SELECT COUNT(*) FROM bien WHERE id_bien IS NULL) AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM bien WHERE id_bien IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT id_bien FROM bien GROUP BY id_bien HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(id_bien) - COUNT(DISTINCT id_bien) FROM bien) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(id_bien AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM bien GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT id_bien) - (CASE WHEN COUNT(*) > COUNT(id_bien) THEN 1 ELSE 0 END) FROM bien) AS BIGINT) AS repeated_key)
  UNION ALL SELECT 6 AS o, * FROM (SELECT 'vente' AS table_name,
    CAST((SELECT COUNT(*) FROM vente WHERE id_vente IS NULL) AS BIGINT) AS empty_keys,
    CAST((SELECT COUNT(*) FROM vente WHERE id_vente IS NULL) AS BIGINT) AS null_keys,
    CAST((SELECT COUNT(*) FROM (SELECT id_vente FROM vente GROUP BY id_vente HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys,
    CAST((SELECT COUNT(id_vente) - COUNT(DISTINCT id_vente) FROM vente) AS BIGINT) AS surplus_rows,
    CAST((SELECT COALESCE(SUM(n), 0) FROM (SELECT COALESCE(regexp_replace(CAST(id_vente AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS t, COUNT(*) AS n FROM vente GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS duplicated_rows,
    CAST((SELECT COUNT(*) - COUNT(DISTINCT id_vente) - (CASE WHEN COUNT(*) > COUNT(id_vente) THEN 1 ELSE 0 END) FROM vente) AS BIGINT) AS repeated_key)
),
r AS (
  SELECT 0 AS o, 'departement.code_region -> region.code_region' AS check_name, CAST((SELECT COUNT(*) FROM departement c WHERE c.code_region IS NULL OR NOT EXISTS (SELECT 1 FROM regions p WHERE p.code_region = c.code_region)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_region) FROM departement c WHERE c.code_region IS NOT NULL AND c.code_region <> '' AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.code_region = c.code_region)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 1 AS o, 'commune.code_departement -> departement.code_departement' AS check_name, CAST((SELECT COUNT(*) FROM commune c WHERE c.code_departement IS NULL OR NOT EXISTS (SELECT 1 FROM departement p WHERE p.code_departement = c.code_departement)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_departement) FROM commune c WHERE c.code_departement IS NOT NULL AND c.code_departement <> '' AND NOT EXISTS (SELECT 1 FROM departement p WHERE p.code_departement = c.code_departement)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 2 AS o, 'population_commune.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM population_commune c WHERE c.id_commune IS NULL OR NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM population_commune c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 3 AS o, 'bien.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.id_commune IS NULL OR NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM bien c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 4 AS o, 'bien.code_type_local -> type_local.code_type_local' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.code_type_local IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_local p WHERE p.code_type_local = c.code_type_local)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_type_local) FROM bien c WHERE c.code_type_local IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_local p WHERE p.code_type_local = c.code_type_local)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 5 AS o, 'vente.id_bien -> bien.id_bien' AS check_name, CAST((SELECT COUNT(*) FROM vente c WHERE c.id_bien IS NULL OR NOT EXISTS (SELECT 1 FROM bien p WHERE p.id_bien = c.id_bien)) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_bien) FROM vente c WHERE c.id_bien IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bien p WHERE p.id_bien = c.id_bien)) AS BIGINT) AS orphan_values
),
g AS (
  SELECT 0 AS o, 'empty_key' AS rule, table_name, 'code_region' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'region'
  UNION ALL SELECT 1 AS o, 'repeated_key' AS rule, table_name, 'code_region' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'region'
  UNION ALL SELECT 2 AS o, 'empty_key' AS rule, table_name, 'code_departement' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'departement'
  UNION ALL SELECT 3 AS o, 'repeated_key' AS rule, table_name, 'code_departement' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'departement'
  UNION ALL SELECT 4 AS o, 'empty_key' AS rule, table_name, 'id_commune' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'commune'
  UNION ALL SELECT 5 AS o, 'repeated_key' AS rule, table_name, 'id_commune' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'commune'
  UNION ALL SELECT 6 AS o, 'empty_key' AS rule, table_name, 'id_commune' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'population_commune'
  UNION ALL SELECT 7 AS o, 'repeated_key' AS rule, table_name, 'id_commune' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'population_commune'
  UNION ALL SELECT 8 AS o, 'empty_key' AS rule, table_name, 'code_type_local' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'type_local'
  UNION ALL SELECT 9 AS o, 'repeated_key' AS rule, table_name, 'code_type_local' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'type_local'
  UNION ALL SELECT 10 AS o, 'empty_key' AS rule, table_name, 'id_bien' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'bien'
  UNION ALL SELECT 11 AS o, 'repeated_key' AS rule, table_name, 'id_bien' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'bien'
  UNION ALL SELECT 12 AS o, 'empty_key' AS rule, table_name, 'id_vente' AS column_name, empty_keys AS violations FROM k WHERE table_name = 'vente'
  UNION ALL SELECT 13 AS o, 'repeated_key' AS rule, table_name, 'id_vente' AS column_name, repeated_key AS violations FROM k WHERE table_name = 'vente'
  UNION ALL SELECT 14 AS o, 'orphan_values' AS rule, 'departement' AS table_name, 'code_region' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'departement.code_region -> region.code_region'
  UNION ALL SELECT 15 AS o, 'orphan_values' AS rule, 'commune' AS table_name, 'code_departement' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'commune.code_departement -> departement.code_departement'
  UNION ALL SELECT 16 AS o, 'orphan_values' AS rule, 'population_commune' AS table_name, 'id_commune' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'population_commune.id_commune -> commune.id_commune'
  UNION ALL SELECT 17 AS o, 'orphan_values' AS rule, 'bien' AS table_name, 'id_commune' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'bien.id_commune -> commune.id_commune'
  UNION ALL SELECT 18 AS o, 'orphan_values' AS rule, 'bien' AS table_name, 'code_type_local' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'bien.code_type_local -> type_local.code_type_local'
  UNION ALL SELECT 19 AS o, 'orphan_values' AS rule, 'vente' AS table_name, 'id_bien' AS column_name, orphan_values AS violations FROM r WHERE check_name = 'vente.id_bien -> bien.id_bien'
)
SELECT rule, table_name, column_name, violations FROM g WHERE violations > 0 ORDER BY o
