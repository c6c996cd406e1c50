-- Price per square metre per department and sale month over priced sales.
WITH s AS (
  SELECT d.code_departement, d.nom_departement, strftime(v.date_mutation, '%Y-%m') AS sale_month,
         CAST(COUNT(*) AS BIGINT) AS nombre_ventes,
         CAST(SUM(v.valeur_fonciere) * 100 AS HUGEINT) AS n,
         CAST(SUM(b.surface_reelle_bati) * 100 AS HUGEINT) AS a
  FROM vente v
  JOIN bien b ON v.id_bien = b.id_bien
  JOIN commune c ON b.id_commune = c.id_commune
  JOIN departement d ON c.code_departement = d.code_departement
  WHERE v.valeur_fonciere IS NOT NULL AND b.surface_reelle_bati > 0
  GROUP BY d.code_departement, d.nom_departement, sale_month
)
SELECT code_departement, nom_departement, sale_month, nombre_ventes, CASE WHEN n IS NULL OR a IS NULL OR a = 0 THEN NULL WHEN (n < 0) <> (a < 0) THEN CAST(-((200 * abs(n) + abs(a)) // (2 * abs(a))) AS DOUBLE) / 100 ELSE CAST((200 * abs(n) + abs(a)) // (2 * abs(a)) AS DOUBLE) / 100 END AS prix_moyen_m2
FROM s
ORDER BY code_departement ASC, sale_month ASC NULLS FIRST, nom_departement ASC NULLS FIRST
