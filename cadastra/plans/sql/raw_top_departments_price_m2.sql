-- Top departments by price per square metre, from the raw extracts.
WITH g AS (SELECT * FROM geo_source WHERE NOT (reg_code IS NULL AND reg_nom IS NULL AND dep_code IS NULL AND dep_nom IS NULL AND com_code IS NULL AND com_nom IS NULL AND aca_nom IS NULL AND com_nom_maj IS NULL)),
cm AS (
  SELECT id_commune, first(dep ORDER BY source_row) AS code_departement, right(id_commune, 3) AS code_commune,
         first(com_nom ORDER BY source_row) AS nom_commune
  FROM (SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 5 THEN lpad((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 5, '0') ELSE (CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS id_commune, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS dep, com_nom FROM g)
  WHERE id_commune IS NOT NULL GROUP BY id_commune
),
d AS (SELECT * FROM dvf_source WHERE NOT (no_disposition IS NULL AND date_mutation IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND no_voie IS NULL AND btq IS NULL AND type_de_voie IS NULL AND code_voie IS NULL AND voie IS NULL AND code_postal IS NULL AND commune IS NULL AND code_departement IS NULL AND code_commune IS NULL AND section_cadastrale IS NULL AND no_plan IS NULL AND surface_carrez_du_1er_lot IS NULL AND nombre_de_lots IS NULL AND code_type_local IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND nature_culture IS NULL AND surface_terrain IS NULL AND nom_acquereur IS NULL)),
k AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY source_row) AS rid FROM (
    SELECT d.*, concat_ws('', (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END), (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 3 THEN lpad((CASE WHEN regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 3, '0') ELSE (CASE WHEN regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(d.code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END)) AS id_commune_key FROM d)
  WHERE id_commune_key IN (SELECT id_commune FROM cm)
),
dp AS (
  SELECT code_departement, first(dep_nom ORDER BY source_row) AS nom_departement
  FROM (SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_departement, dep_nom FROM g)
  WHERE code_departement IS NOT NULL GROUP BY code_departement
),
bn AS (SELECT rid AS id_bien, id_commune_key AS id_commune, TRY_CAST(round(TRY_CAST(replace(replace((CASE WHEN regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS surface_reelle_bati FROM k),
vt AS (SELECT rid AS id_bien, TRY_CAST(round(TRY_CAST(replace(replace((CASE WHEN regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS valeur_fonciere FROM k),
s AS (
  SELECT dp.code_departement, dp.nom_departement,
         CAST(SUM(vt.valeur_fonciere) * 100 AS HUGEINT) AS n, CAST(SUM(bn.surface_reelle_bati) * 100 AS HUGEINT) AS a
  FROM vt JOIN bn ON vt.id_bien = bn.id_bien JOIN cm ON bn.id_commune = cm.id_commune
  JOIN dp ON cm.code_departement = dp.code_departement
  WHERE vt.valeur_fonciere IS NOT NULL AND bn.surface_reelle_bati > 0
  GROUP BY dp.code_departement, dp.nom_departement
)
SELECT code_departement, nom_departement, CASE WHEN n IS NULL OR a IS NULL OR a = 0 THEN NULL WHEN (n < 0) <> (a < 0) THEN CAST(-((200 * abs(n) + abs(a)) // (2 * abs(a))) AS DOUBLE) / 100 ELSE CAST((200 * abs(n) + abs(a)) // (2 * abs(a)) AS DOUBLE) / 100 END AS prix_moyen_m2
FROM s
ORDER BY prix_moyen_m2 DESC, code_departement ASC
LIMIT 10
