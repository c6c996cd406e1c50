-- Sales of the first and second quarter of 2020 and the growth between them.
WITH c AS (
  SELECT CAST(COUNT(*) FILTER (WHERE date_mutation BETWEEN DATE '2020-01-01' AND DATE '2020-03-31') AS HUGEINT) AS t1,
         CAST(COUNT(*) FILTER (WHERE date_mutation BETWEEN DATE '2020-04-01' AND DATE '2020-06-30') AS HUGEINT) AS t2
  FROM vente
)
SELECT CAST(t1 AS BIGINT) AS ventes_t1, CAST(t2 AS BIGINT) AS ventes_t2,
       CASE WHEN (100 * (t2 - t1)) IS NULL OR t1 IS NULL OR t1 = 0 THEN NULL WHEN ((100 * (t2 - t1)) < 0) <> (t1 < 0) THEN CAST(-((200 * abs((100 * (t2 - t1))) + abs(t1)) // (2 * abs(t1))) AS DOUBLE) / 100 ELSE CAST((200 * abs((100 * (t2 - t1))) + abs(t1)) // (2 * abs(t1)) AS DOUBLE) / 100 END AS taux_evolution_pourcentage
FROM c
