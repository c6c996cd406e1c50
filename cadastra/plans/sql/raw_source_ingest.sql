-- Rows read and rows kept per raw extract.
SELECT 'dvf' AS source_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) FILTER (WHERE NOT (no_disposition IS NULL AND date_mutation IS NULL AND nature_mutation IS NULL AND valeur_fonciere IS NULL AND no_voie IS NULL AND btq IS NULL AND type_de_voie IS NULL AND code_voie IS NULL AND voie IS NULL AND code_postal IS NULL AND commune IS NULL AND code_departement IS NULL AND code_commune IS NULL AND section_cadastrale IS NULL AND no_plan IS NULL AND surface_carrez_du_1er_lot IS NULL AND nombre_de_lots IS NULL AND code_type_local IS NULL AND type_local IS NULL AND surface_reelle_bati IS NULL AND nombre_pieces_principales IS NULL AND nature_culture IS NULL AND surface_terrain IS NULL AND nom_acquereur IS NULL)) AS BIGINT) AS rows_kept FROM dvf_source
UNION ALL SELECT 'population', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE NOT (CODREG IS NULL AND CODDEP IS NULL AND CODCOM IS NULL AND COM IS NULL AND PMUN IS NULL AND PCAP IS NULL AND PTOT IS NULL)) AS BIGINT) FROM population_source
UNION ALL SELECT 'geography', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) FILTER (WHERE NOT (reg_code IS NULL AND reg_nom IS NULL AND dep_code IS NULL AND dep_nom IS NULL AND com_code IS NULL AND com_nom IS NULL AND aca_nom IS NULL AND com_nom_maj IS NULL)) AS BIGINT) FROM geo_source
