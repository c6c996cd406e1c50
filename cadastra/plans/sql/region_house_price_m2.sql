-- Price per square metre of priced houses in region 11.
WITH s AS (
  SELECT CAST(SUM(v.valeur_fonciere) * 100 AS HUGEINT) AS n,
         CAST(SUM(b.surface_reelle_bati) * 100 AS HUGEINT) AS a
  FROM vente v
  JOIN bien b ON v.id_bien = b.id_bien
  JOIN type_local t ON b.code_type_local = t.code_type_local
  JOIN commune c ON b.id_commune = c.id_commune
  JOIN departement d ON c.code_departement = d.code_departement
  JOIN regions r ON d.code_region = r.code_region
  WHERE t.libelle_type_local = 'Maison' AND r.code_region = '11'
    AND v.valeur_fonciere IS NOT NULL AND b.surface_reelle_bati > 0
)
SELECT CASE WHEN n IS NULL OR a IS NULL OR a = 0 THEN NULL WHEN (n < 0) <> (a < 0) THEN CAST(-((200 * abs(n) + abs(a)) // (2 * abs(a))) AS DOUBLE) / 100 ELSE CAST((200 * abs(n) + abs(a)) // (2 * abs(a)) AS DOUBLE) / 100 END AS prix_moyen_m2_maison_idf FROM s
