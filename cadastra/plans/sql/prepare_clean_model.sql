-- Row counts of the seven tables prepared from the raw extracts.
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
rg AS (SELECT code_region FROM (SELECT (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_region FROM g) WHERE code_region IS NOT NULL GROUP BY code_region),
pp AS (SELECT id_commune FROM (SELECT concat_ws('', (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END), (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 3 THEN lpad((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 3, '0') ELSE (CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END)) AS id_commune FROM population_source WHERE NOT (CODREG IS NULL AND CODDEP IS NULL AND CODCOM IS NULL AND COM IS NULL AND PMUN IS NULL AND PCAP IS NULL AND PTOT IS NULL))
      WHERE id_commune IN (SELECT id_commune FROM cm) GROUP BY id_commune),
tt AS (SELECT TRY_CAST(TRY_CAST(replace(replace((CASE WHEN regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)) AS BIGINT) AS code FROM k WHERE TRY_CAST(TRY_CAST(replace(replace((CASE WHEN regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT 'region' AS table_name, CAST((SELECT COUNT(*) FROM rg) AS BIGINT) AS row_count
UNION ALL SELECT 'departement', CAST((SELECT COUNT(*) FROM dp) AS BIGINT)
UNION ALL SELECT 'commune', CAST((SELECT COUNT(*) FROM cm) AS BIGINT)
UNION ALL SELECT 'population_commune', CAST((SELECT COUNT(*) FROM pp) AS BIGINT)
UNION ALL SELECT 'type_local', CAST((SELECT COUNT(*) FROM tt) AS BIGINT)
UNION ALL SELECT 'bien', CAST((SELECT COUNT(*) FROM k) AS BIGINT)
UNION ALL SELECT 'vente', CAST((SELECT COUNT(*) FROM k) AS BIGINT)
