-- Populations of known communes, first row winning.
WITH g AS (SELECT * FROM geo_source WHERE NOT (reg_code IS NULL AND reg_nom IS NULL AND dep_code IS NULL AND dep_nom IS NULL AND com_code IS NULL AND com_nom IS NULL AND aca_nom IS NULL AND com_nom_maj IS NULL)),
cm AS (
  SELECT id_commune, first(dep ORDER BY source_row) AS code_departement, right(id_commune, 3) AS code_commune,
         first(com_nom ORDER BY source_row) AS nom_commune
  FROM (SELECT source_row, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 5 THEN lpad((CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 5, '0') ELSE (CASE WHEN regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(com_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS id_commune, (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(dep_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END) AS dep, com_nom FROM g)
  WHERE id_commune IS NOT NULL GROUP BY id_commune
),
p AS (SELECT source_row, concat_ws('', (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 2 THEN lpad((CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 2, '0') ELSE (CASE WHEN regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODDEP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END), (CASE WHEN regexp_full_match((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '[0-9]+') AND length((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END)) < 3 THEN lpad((CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), 3, '0') ELSE (CASE WHEN regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(CODCOM, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) END)) AS id_commune, TRY_CAST(TRY_CAST(replace(replace((CASE WHEN regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(PMUN, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)) AS BIGINT) AS pm, TRY_CAST(TRY_CAST(replace(replace((CASE WHEN regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(PCAP, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)) AS BIGINT) AS pc, TRY_CAST(TRY_CAST(replace(replace((CASE WHEN regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(PTOT, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), ' ', ''), ',', '.') AS DECIMAL(38,18)) AS BIGINT) AS pt
      FROM population_source WHERE NOT (CODREG IS NULL AND CODDEP IS NULL AND CODCOM IS NULL AND COM IS NULL AND PMUN IS NULL AND PCAP IS NULL AND PTOT IS NULL))
SELECT id_commune, first(pm ORDER BY source_row) AS population_municipale, first(pc ORDER BY source_row) AS population_comptee_a_part,
       first(pt ORDER BY source_row) AS population_totale
FROM p WHERE id_commune IN (SELECT id_commune FROM cm)
GROUP BY id_commune ORDER BY id_commune
