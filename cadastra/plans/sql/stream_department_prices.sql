-- Priced sales and price per square metre of every department.
WITH s AS (
  SELECT d.code_departement, d.nom_departement, COUNT(*) AS nombre_ventes,
         CAST(SUM(v.valeur_fonciere) * 100 AS HUGEINT) AS n,
         CAST(SUM(b.surface_reelle_bati) * 100 AS HUGEINT) AS a
  FROM vente v
  JOIN bien b USING (id_bien)
  JOIN commune c USING (id_commune)
  JOIN departement d USING (code_departement)
  WHERE v.valeur_fonciere IS NOT NULL AND b.surface_reelle_bati > 0
  GROUP BY d.code_departement, d.nom_departement
)
SELECT code_departement, nom_departement, nombre_ventes,
       sign(n) * ((200 * abs(n) + a) // (2 * a)) / 100 AS prix_moyen_m2
FROM s
ORDER BY code_departement
