-- Communes of department 2B still referred to by properties or populations.
WITH requested AS (SELECT DISTINCT id_commune FROM commune WHERE code_departement = '2B'),
b AS (SELECT id_commune, COUNT(*) AS n FROM bien WHERE id_commune IN (SELECT id_commune FROM requested) GROUP BY id_commune),
p AS (SELECT id_commune, COUNT(*) AS n FROM population_commune WHERE id_commune IN (SELECT id_commune FROM requested) GROUP BY id_commune)
SELECT r.id_commune, CAST(coalesce(b.n, 0) AS BIGINT) AS bien_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS population_rows
FROM requested r LEFT JOIN b ON r.id_commune = b.id_commune LEFT JOIN p ON r.id_commune = p.id_commune
WHERE b.n IS NOT NULL OR p.n IS NOT NULL
ORDER BY r.id_commune
