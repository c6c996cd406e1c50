-- Amount and area cells of every raw sale line.
SELECT source_row, TRY_CAST(round(TRY_CAST(replace(replace((CASE WHEN regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(valeur_fonciere, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(14,2)) AS valeur_fonciere, TRY_CAST(round(TRY_CAST(replace(replace((CASE WHEN regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(surface_carrez_du_1er_lot, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS surface_carrez, TRY_CAST(round(TRY_CAST(replace(replace((CASE WHEN regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(surface_reelle_bati, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS surface_reelle_bati
FROM dvf_source
