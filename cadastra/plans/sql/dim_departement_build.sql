-- Departments from the raw geography, first row winning.
WITH g AS (SELECT * FROM geo_source WHERE NOT (reg_code IS NULL AND reg_nom IS NULL AND dep_code IS NULL AND dep_nom IS NULL AND com_code IS NULL AND com_nom IS NULL AND aca_nom IS NULL AND com_nom_maj IS NULL))
SELECT code_departement, first(dep_nom ORDER BY source_row) AS nom_departement, first(code_region ORDER BY source_row) AS code_region
FROM (SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_departement, dep_nom, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(reg_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_region FROM g)
WHERE code_departement IS NOT NULL GROUP BY code_departement ORDER BY code_departement
