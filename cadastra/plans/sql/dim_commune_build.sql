-- Communes from the raw geography, first row winning.
WITH g AS (SELECT * FROM geo_source WHERE NOT (reg_code IS NULL AND reg_nom IS NULL AND dep_code IS NULL AND dep_nom IS NULL AND com_code IS NULL AND com_nom IS NULL AND aca_nom IS NULL AND com_nom_maj IS NULL)),
cm AS (
  SELECT id_commune, first(dep ORDER BY source_row) AS code_departement, right(id_commune, 3) AS code_commune,
         first(com_nom ORDER BY source_row) AS nom_commune
  FROM (SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 5 THEN lpad((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 5, '0') ELSE (CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS id_commune, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS dep, com_nom FROM g)
  WHERE id_commune IS NOT NULL GROUP BY id_commune
)
SELECT id_commune, code_departement, code_commune, nom_commune FROM cm ORDER BY id_commune
