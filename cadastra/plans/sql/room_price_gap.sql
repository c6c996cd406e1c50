-- Price per square metre of priced two- and three-room apartments and their gap.
WITH s AS (
  SELECT CAST(SUM(v.valeur_fonciere) FILTER (WHERE b.nombre_pieces_principales = 2) * 100 AS HUGEINT) AS v2,
         CAST(SUM(b.surface_reelle_bati) FILTER (WHERE b.nombre_pieces_principales = 2) * 100 AS HUGEINT) AS a2,
         CAST(SUM(v.valeur_fonciere) FILTER (WHERE b.nombre_pieces_principales = 3) * 100 AS HUGEINT) AS v3,
         CAST(SUM(b.surface_reelle_bati) FILTER (WHERE b.nombre_pieces_principales = 3) * 100 AS HUGEINT) AS a3
  FROM vente v
  JOIN bien b ON v.id_bien = b.id_bien
  JOIN type_local t ON b.code_type_local = t.code_type_local
  WHERE t.libelle_type_local = 'Appartement'
    AND v.valeur_fonciere IS NOT NULL AND b.surface_reelle_bati > 0
), g AS (
  SELECT v2, a2, v3, a3, 100 * (v3 * a2 - v2 * a3) AS gn, a3 * v2 AS gd FROM s
)
SELECT CASE WHEN v2 IS NULL OR a2 IS NULL OR a2 = 0 THEN NULL WHEN (v2 < 0) <> (a2 < 0) THEN CAST(-((200 * abs(v2) + abs(a2)) // (2 * abs(a2))) AS DOUBLE) / 100 ELSE CAST((200 * abs(v2) + abs(a2)) // (2 * abs(a2)) AS DOUBLE) / 100 END AS prix_m2_2_pieces,
       CASE WHEN v3 IS NULL OR a3 IS NULL OR a3 = 0 THEN NULL WHEN (v3 < 0) <> (a3 < 0) THEN CAST(-((200 * abs(v3) + abs(a3)) // (2 * abs(a3))) AS DOUBLE) / 100 ELSE CAST((200 * abs(v3) + abs(a3)) // (2 * abs(a3)) AS DOUBLE) / 100 END AS prix_m2_3_pieces,
       CASE WHEN a2 IS NULL OR a3 IS NULL OR v2 = 0 THEN NULL ELSE CASE WHEN gn IS NULL OR gd IS NULL OR gd = 0 THEN NULL WHEN (gn < 0) <> (gd < 0) THEN CAST(-((200 * abs(gn) + abs(gd)) // (2 * abs(gd))) AS DOUBLE) / 100 ELSE CAST((200 * abs(gn) + abs(gd)) // (2 * abs(gd)) AS DOUBLE) / 100 END END
         AS difference_pourcentage
FROM g
