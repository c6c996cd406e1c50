-- Cleaned free-text cells of every raw sale line.
SELECT source_row, (CASE WHEN regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(nature_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS nature_mutation, (CASE WHEN regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(type_local, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS libelle_type_local, (CASE WHEN regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS voie, (CASE WHEN regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(type_de_voie, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS type_voie, (CASE WHEN regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(btq, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS btq, (CASE WHEN regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(commune, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS commune
FROM dvf_source
