-- Primary-key values carried by two or more rows, nulls being one value.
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
)
SELECT table_name, duplicate_keys, CASE WHEN duplicate_keys = 0 THEN 'OK' ELSE 'FAIL' END AS statut FROM k ORDER BY o
