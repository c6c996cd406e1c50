-- Rows breaking the declared not-null, length and non-negative rules.
WITH x AS (
  SELECT 0 AS o, 'region' AS table_name, 'code_region' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM regions WHERE code_region IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 1 AS o, 'region' AS table_name, 'code_region' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM regions WHERE length(code_region) > 2) AS BIGINT) AS violations
  UNION ALL SELECT 2 AS o, 'region' AS table_name, 'nom_region' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM regions WHERE nom_region IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 3 AS o, 'region' AS table_name, 'nom_region' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM regions WHERE length(nom_region) > 100) AS BIGINT) AS violations
  UNION ALL SELECT 4 AS o, 'departement' AS table_name, 'code_departement' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE code_departement IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 5 AS o, 'departement' AS table_name, 'code_departement' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE length(code_departement) > 3) AS BIGINT) AS violations
  UNION ALL SELECT 6 AS o, 'departement' AS table_name, 'nom_departement' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE nom_departement IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 7 AS o, 'departement' AS table_name, 'nom_departement' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE length(nom_departement) > 100) AS BIGINT) AS violations
  UNION ALL SELECT 8 AS o, 'departement' AS table_name, 'code_region' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE code_region IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 9 AS o, 'departement' AS table_name, 'code_region' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM departement WHERE length(code_region) > 2) AS BIGINT) AS violations
  UNION ALL SELECT 10 AS o, 'commune' AS table_name, 'id_commune' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE id_commune IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 11 AS o, 'commune' AS table_name, 'id_commune' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE length(id_commune) > 6) AS BIGINT) AS violations
  UNION ALL SELECT 12 AS o, 'commune' AS table_name, 'code_departement' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE code_departement IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 13 AS o, 'commune' AS table_name, 'code_departement' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE length(code_departement) > 3) AS BIGINT) AS violations
  UNION ALL SELECT 14 AS o, 'commune' AS table_name, 'code_commune' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE code_commune IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 15 AS o, 'commune' AS table_name, 'code_commune' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE length(code_commune) > 3) AS BIGINT) AS violations
  UNION ALL SELECT 16 AS o, 'commune' AS table_name, 'nom_commune' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE nom_commune IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 17 AS o, 'commune' AS table_name, 'nom_commune' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM commune WHERE length(nom_commune) > 150) AS BIGINT) AS violations
  UNION ALL SELECT 18 AS o, 'population_commune' AS table_name, 'id_commune' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM population_commune WHERE id_commune IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 19 AS o, 'population_commune' AS table_name, 'id_commune' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM population_commune WHERE length(id_commune) > 6) AS BIGINT) AS violations
  UNION ALL SELECT 20 AS o, 'population_commune' AS table_name, 'population_municipale' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM population_commune WHERE population_municipale < 0) AS BIGINT) AS violations
  UNION ALL SELECT 21 AS o, 'population_commune' AS table_name, 'population_comptee_a_part' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM population_commune WHERE population_comptee_a_part < 0) AS BIGINT) AS violations
  UNION ALL SELECT 22 AS o, 'population_commune' AS table_name, 'population_totale' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM population_commune WHERE population_totale < 0) AS BIGINT) AS violations
  UNION ALL SELECT 23 AS o, 'type_local' AS table_name, 'code_type_local' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM type_local WHERE code_type_local IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 24 AS o, 'type_local' AS table_name, 'code_type_local' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM type_local WHERE code_type_local < 0) AS BIGINT) AS violations
  UNION ALL SELECT 25 AS o, 'type_local' AS table_name, 'libelle_type_local' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM type_local WHERE libelle_type_local IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 26 AS o, 'type_local' AS table_name, 'libelle_type_local' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM type_local WHERE length(libelle_type_local) > 100) AS BIGINT) AS violations
  UNION ALL SELECT 27 AS o, 'bien' AS table_name, 'id_bien' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE id_bien IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 28 AS o, 'bien' AS table_name, 'id_bien' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE id_bien < 0) AS BIGINT) AS violations
  UNION ALL SELECT 29 AS o, 'bien' AS table_name, 'id_commune' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE id_commune IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 30 AS o, 'bien' AS table_name, 'id_commune' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE length(id_commune) > 6) AS BIGINT) AS violations
  UNION ALL SELECT 31 AS o, 'bien' AS table_name, 'numero_voie' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE numero_voie < 0) AS BIGINT) AS violations
  UNION ALL SELECT 32 AS o, 'bien' AS table_name, 'btq' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE length(btq) > 10) AS BIGINT) AS violations
  UNION ALL SELECT 33 AS o, 'bien' AS table_name, 'type_voie' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE length(type_voie) > 30) AS BIGINT) AS violations
  UNION ALL SELECT 34 AS o, 'bien' AS table_name, 'voie' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE length(voie) > 150) AS BIGINT) AS violations
  UNION ALL SELECT 35 AS o, 'bien' AS table_name, 'code_postal' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE length(code_postal) > 5) AS BIGINT) AS violations
  UNION ALL SELECT 36 AS o, 'bien' AS table_name, 'nombre_pieces_principales' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE nombre_pieces_principales < 0) AS BIGINT) AS violations
  UNION ALL SELECT 37 AS o, 'bien' AS table_name, 'code_type_local' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM bien WHERE code_type_local < 0) AS BIGINT) AS violations
  UNION ALL SELECT 38 AS o, 'vente' AS table_name, 'id_vente' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE id_vente IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 39 AS o, 'vente' AS table_name, 'id_vente' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE id_vente < 0) AS BIGINT) AS violations
  UNION ALL SELECT 40 AS o, 'vente' AS table_name, 'id_bien' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE id_bien IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 41 AS o, 'vente' AS table_name, 'id_bien' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE id_bien < 0) AS BIGINT) AS violations
  UNION ALL SELECT 42 AS o, 'vente' AS table_name, 'numero_disposition' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE numero_disposition < 0) AS BIGINT) AS violations
  UNION ALL SELECT 43 AS o, 'vente' AS table_name, 'date_mutation' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE date_mutation IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 44 AS o, 'vente' AS table_name, 'nature_mutation' AS column_name, 'not_null' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE nature_mutation IS NULL) AS BIGINT) AS violations
  UNION ALL SELECT 45 AS o, 'vente' AS table_name, 'nature_mutation' AS column_name, 'max_length' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE length(nature_mutation) > 80) AS BIGINT) AS violations
  UNION ALL SELECT 46 AS o, 'vente' AS table_name, 'nombre_lots' AS column_name, 'non_negative' AS rule, CAST((SELECT COUNT(*) FROM vente WHERE nombre_lots < 0) AS BIGINT) AS violations
)
SELECT table_name, column_name, rule, violations, CASE WHEN violations = 0 THEN 'OK' ELSE 'FAIL' END AS status FROM x ORDER BY o
