-- Property type codes and labels against the two expected types.
WITH ty AS (
  SELECT CAST(COUNT(DISTINCT code_type_local) AS BIGINT) AS nombre_types,
         CAST(COUNT(*) FILTER (WHERE code_type_local = 1) AS BIGINT) AS lignes_maison,
         CAST(COUNT(*) FILTER (WHERE code_type_local = 2) AS BIGINT) AS lignes_appartement,
         CAST(COUNT(*) FILTER (WHERE code_type_local IS NULL OR code_type_local NOT IN (1, 2)) AS BIGINT) AS types_inattendus
  FROM bien
), tl AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE code_type_local = 1 AND libelle_type_local = 'Maison') AS house,
         COUNT(*) FILTER (WHERE code_type_local = 2 AND libelle_type_local = 'Appartement') AS flat
  FROM type_local
)
SELECT nombre_types, lignes_maison, lignes_appartement, types_inattendus,
       CASE WHEN types_inattendus = 0 AND lignes_maison > 0 AND lignes_appartement > 0 AND tl.n = 2 AND tl.house = 1 AND tl.flat = 1 THEN 'OK' ELSE 'FAIL' END AS statut
FROM ty, tl
