-- Cleaned code cells of every raw sale line.
SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_departement, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_departement, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 3 THEN lpad((CASE WHEN regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 3, '0') ELSE (CASE WHEN regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_commune, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 5 THEN lpad((CASE WHEN regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 5, '0') ELSE (CASE WHEN regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(code_postal, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS code_postal
FROM dvf_source
