WITH region_rows AS (SELECT *, count(*) AS copies FROM regions GROUP BY ALL),
region_ok AS (
    SELECT * FROM region_rows
    WHERE nom_region IS NOT NULL AND length(nom_region) <= 100
      AND trim(code_region) <> '' AND length(code_region) <= 2
    QUALIFY count(*) OVER (PARTITION BY code_region) = 1
),
departement_rows AS (SELECT *, count(*) AS copies FROM departement GROUP BY ALL),
departement_ok AS (
    SELECT * FROM departement_rows
    WHERE nom_departement IS NOT NULL AND length(nom_departement) <= 100
      AND trim(code_departement) <> '' AND length(code_departement) <= 3
      AND length(code_region) <= 2 AND code_region IN (SELECT code_region FROM region_ok)
    QUALIFY count(*) OVER (PARTITION BY code_departement) = 1
),
commune_rows AS (SELECT *, count(*) AS copies FROM commune GROUP BY ALL),
commune_ok AS (
    SELECT * FROM commune_rows
    WHERE nom_commune IS NOT NULL AND length(nom_commune) <= 150 AND length(code_commune) <= 3
      AND trim(id_commune) <> '' AND length(id_commune) <= 6
      AND code_departement IN (SELECT code_departement FROM departement_ok)
    QUALIFY count(*) OVER (PARTITION BY id_commune) = 1
),
population_rows AS (SELECT *, count(*) AS copies FROM population_commune GROUP BY ALL),
population_ok AS (
    SELECT * FROM population_rows
    WHERE coalesce(population_municipale, 0) >= 0 AND coalesce(population_comptee_a_part, 0) >= 0
      AND coalesce(population_totale, 0) >= 0 AND id_commune IN (SELECT id_commune FROM commune_ok)
    QUALIFY count(*) OVER (PARTITION BY id_commune) = 1
),
type_rows AS (SELECT *, count(*) AS copies FROM type_local GROUP BY ALL),
type_ok AS (
    SELECT * FROM type_rows
    WHERE code_type_local >= 0 AND length(libelle_type_local) <= 100
    QUALIFY count(*) OVER (PARTITION BY code_type_local) = 1
),
bien_rows AS (SELECT *, count(*) AS copies FROM bien GROUP BY ALL),
bien_ok AS (
    SELECT * FROM bien_rows
    WHERE id_bien >= 0 AND coalesce(numero_voie, 0) >= 0 AND coalesce(nombre_pieces_principales, 0) >= 0
      AND length(coalesce(btq, '')) <= 10 AND length(coalesce(type_voie, '')) <= 30
      AND length(coalesce(voie, '')) <= 150 AND length(coalesce(code_postal, '')) <= 5
      AND id_commune IN (SELECT id_commune FROM commune_ok)
      AND (code_type_local IS NULL OR code_type_local IN (SELECT code_type_local FROM type_ok))
    QUALIFY count(*) OVER (PARTITION BY id_bien) = 1
),
vente_rows AS (SELECT *, count(*) AS copies FROM vente GROUP BY ALL),
vente_ok AS (
    SELECT * FROM vente_rows
    WHERE id_vente >= 0 AND id_bien IN (SELECT id_bien FROM bien_ok) AND date_mutation IS NOT NULL
      AND length(nature_mutation) <= 80 AND coalesce(numero_disposition, 0) >= 0
      AND coalesce(nombre_lots, 0) >= 0
    QUALIFY count(*) OVER (PARTITION BY id_vente) = 1
),
counts AS (
    SELECT 1 AS place, 'region' AS table_name, (SELECT count(*) FROM region_ok) AS ok, sum(copies) AS n, count(*) AS kinds FROM region_rows
    UNION ALL SELECT 2, 'departement', (SELECT count(*) FROM departement_ok), sum(copies), count(*) FROM departement_rows
    UNION ALL SELECT 3, 'commune', (SELECT count(*) FROM commune_ok), sum(copies), count(*) FROM commune_rows
    UNION ALL SELECT 4, 'population_commune', (SELECT count(*) FROM population_ok), sum(copies), count(*) FROM population_rows
    UNION ALL SELECT 5, 'type_local', (SELECT count(*) FROM type_ok), sum(copies), count(*) FROM type_rows
    UNION ALL SELECT 6, 'bien', (SELECT count(*) FROM bien_ok), sum(copies), count(*) FROM bien_rows
    UNION ALL SELECT 7, 'vente', (SELECT count(*) FROM vente_ok), sum(copies), count(*) FROM vente_rows
)
SELECT table_name, n::BIGINT AS rows_read, ok AS rows_published, (n - kinds)::BIGINT AS rows_repeated,
       kinds - ok AS rows_quarantined
FROM counts ORDER BY place
