-- Every model check with an overall verdict.
WITH c AS (
  SELECT 0 AS o, 'region' AS table_name, CAST(19 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM regions) AS BIGINT) AS actual
  UNION ALL SELECT 1 AS o, 'departement' AS table_name, CAST(109 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM departement) AS BIGINT) AS actual
  UNION ALL SELECT 2 AS o, 'commune' AS table_name, CAST(38916 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM commune) AS BIGINT) AS actual
  UNION ALL SELECT 3 AS o, 'population_commune' AS table_name, CAST(34991 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM population_commune) AS BIGINT) AS actual
  UNION ALL SELECT 4 AS o, 'type_local' AS table_name, CAST(2 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM type_local) AS BIGINT) AS actual
  UNION ALL SELECT 5 AS o, 'bien' AS table_name, CAST(34169 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM bien) AS BIGINT) AS actual
  UNION ALL SELECT 6 AS o, 'vente' AS table_name, CAST(34169 AS BIGINT) AS expected, CAST((SELECT COUNT(*) FROM vente) AS BIGINT) AS actual
),
k AS (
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
rs AS (
  SELECT 0 AS o, 'departement.code_region -> region.code_region' AS check_name, CAST((SELECT COUNT(*) FROM departement c WHERE c.code_region IS NULL OR regexp_replace(CAST(c.code_region AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM regions p WHERE regexp_replace(CAST(p.code_region AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.code_region AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_region) FROM departement c WHERE c.code_region IS NOT NULL AND c.code_region <> '' AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.code_region = c.code_region)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 1 AS o, 'commune.code_departement -> departement.code_departement' AS check_name, CAST((SELECT COUNT(*) FROM commune c WHERE c.code_departement IS NULL OR regexp_replace(CAST(c.code_departement AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM departement p WHERE regexp_replace(CAST(p.code_departement AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.code_departement AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_departement) FROM commune c WHERE c.code_departement IS NOT NULL AND c.code_departement <> '' AND NOT EXISTS (SELECT 1 FROM departement p WHERE p.code_departement = c.code_departement)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 2 AS o, 'population_commune.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM population_commune c WHERE c.id_commune IS NULL OR regexp_replace(CAST(c.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM commune p WHERE regexp_replace(CAST(p.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM population_commune c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 3 AS o, 'bien.id_commune -> commune.id_commune' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.id_commune IS NULL OR regexp_replace(CAST(c.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM commune p WHERE regexp_replace(CAST(p.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.id_commune AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_commune) FROM bien c WHERE c.id_commune IS NOT NULL AND c.id_commune <> '' AND NOT EXISTS (SELECT 1 FROM commune p WHERE p.id_commune = c.id_commune)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 4 AS o, 'bien.code_type_local -> type_local.code_type_local' AS check_name, CAST((SELECT COUNT(*) FROM bien c WHERE c.code_type_local IS NULL OR regexp_replace(CAST(c.code_type_local AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM type_local p WHERE regexp_replace(CAST(p.code_type_local AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.code_type_local AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.code_type_local) FROM bien c WHERE c.code_type_local IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_local p WHERE p.code_type_local = c.code_type_local)) AS BIGINT) AS orphan_values
  UNION ALL SELECT 5 AS o, 'vente.id_bien -> bien.id_bien' AS check_name, CAST((SELECT COUNT(*) FROM vente c WHERE c.id_bien IS NULL OR regexp_replace(CAST(c.id_bien AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR NOT EXISTS (SELECT 1 FROM bien p WHERE regexp_replace(CAST(p.id_bien AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = regexp_replace(CAST(c.id_bien AS VARCHAR), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS BIGINT) AS orphan_rows, CAST((SELECT COUNT(DISTINCT c.id_bien) FROM vente c WHERE c.id_bien IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bien p WHERE p.id_bien = c.id_bien)) AS BIGINT) AS orphan_values
),
d AS (
  SELECT MIN(date_mutation) AS premiere_date, MAX(date_mutation) AS derniere_date,
         CAST(COUNT(*) AS BIGINT) AS nombre_ventes,
         CAST(COUNT(*) FILTER (WHERE date_mutation IS NULL) AS BIGINT) AS dates_invalides
  FROM vente
),
ty AS (
  SELECT CAST(COUNT(DISTINCT code_type_local) AS BIGINT) AS nombre_types,
         CAST(COUNT(*) FILTER (WHERE code_type_local = 1) AS BIGINT) AS lignes_maison,
         CAST(COUNT(*) FILTER (WHERE code_type_local = 2) AS BIGINT) AS lignes_appartement,
         CAST(COUNT(*) FILTER (WHERE code_type_local IS NULL OR code_type_local NOT IN (1, 2)) AS BIGINT) AS types_inattendus
  FROM bien
), tl AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE code_type_local = 1 AND libelle_type_local = 'Maison') AS house,
         COUNT(*) FILTER (WHERE code_type_local = 2 AND libelle_type_local = 'Appartement') AS flat
  FROM type_local
),
s AS (
  SELECT CASE WHEN table_name = 'regions' THEN 'region' ELSE table_name END AS table_name, column_name
  FROM information_schema.columns WHERE table_name IN ('regions', 'departement', 'commune', 'population_commune', 'type_local', 'bien', 'vente') AND (lower(column_name) LIKE '%acqu%' OR lower(column_name) LIKE '%prenom%' OR lower(column_name) LIKE '%acheteur%' OR lower(column_name) LIKE '%buyer%')
),
w AS (
  SELECT 0 AS g, o, 'row_count' AS check_name, table_name, actual AS measure, expected FROM c
  UNION ALL SELECT 1, o, 'null_keys', table_name, empty_keys, 0 FROM k
  UNION ALL SELECT 2, o, 'duplicated_rows', table_name, duplicated_rows, 0 FROM k
  UNION ALL SELECT 3, o, 'orphan_rows', check_name, orphan_rows, 0 FROM rs
  UNION ALL SELECT 4, o, 'orphan_values', check_name, orphan_values, 0 FROM r
  UNION ALL SELECT 5, 0, 'date_range', NULL, (dates_invalides + CASE WHEN premiere_date = DATE '2020-01-02' THEN 0 ELSE 1 END + CASE WHEN derniere_date = DATE '2020-06-30' THEN 0 ELSE 1 END), 0 FROM d
  UNION ALL SELECT 6, 0, 'type_domain', NULL, types_inattendus, 0 FROM ty
  UNION ALL SELECT 7, 0, 'sensitive_columns', NULL, (SELECT COUNT(*) FROM s), 0
), x AS (
  SELECT g, o, check_name, table_name, CAST(measure AS BIGINT) AS measure, CAST(expected AS BIGINT) AS expected, CASE WHEN measure = expected THEN 'OK' ELSE 'FAIL' END AS status FROM w
)
SELECT check_name, table_name, measure, expected, status FROM (
  SELECT * FROM x
  UNION ALL
  SELECT 8, 0, 'overall', NULL, CAST((SELECT COUNT(*) FROM x WHERE status = 'FAIL') AS BIGINT), CAST(0 AS BIGINT), CASE WHEN (SELECT COUNT(*) FROM x WHERE status = 'FAIL') = 0 THEN 'OK' ELSE 'FAIL' END
) ORDER BY g, o
