-- Properties of the first commune of five departments, with their sales.
WITH wanted AS (
  SELECT MIN(id_commune) AS id_commune
  FROM bien
  WHERE left(id_commune, 2) IN ('06', '13', '33', '59', '69')
  GROUP BY left(id_commune, 2)
)
SELECT b.id_commune, b.id_bien, b.code_type_local, b.surface_reelle_bati,
       v.id_vente, v.date_mutation, v.valeur_fonciere
FROM bien b
JOIN wanted USING (id_commune)
LEFT JOIN vente v ON v.id_bien = b.id_bien
