-- First and last sale dates against the half-year bounds.
WITH d AS (
  SELECT MIN(date_mutation) AS premiere_date, MAX(date_mutation) AS derniere_date,
         CAST(COUNT(*) AS BIGINT) AS nombre_ventes,
         CAST(COUNT(*) FILTER (WHERE date_mutation IS NULL) AS BIGINT) AS dates_invalides
  FROM vente
)
SELECT premiere_date, derniere_date, nombre_ventes, dates_invalides,
       strftime(premiere_date, '%d/%m/%Y') || ' au ' || strftime(derniere_date, '%d/%m/%Y') AS periode,
       CASE WHEN (dates_invalides + CASE WHEN premiere_date = DATE '2020-01-02' THEN 0 ELSE 1 END + CASE WHEN derniere_date = DATE '2020-06-30' THEN 0 ELSE 1 END) = 0 THEN 'OK' ELSE 'FAIL' END AS statut
FROM d
