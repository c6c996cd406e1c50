-- Columns whose names suggest buyer identity.
WITH s AS (
  SELECT CASE WHEN table_name = 'regions' THEN 'region' ELSE table_name END AS table_name, column_name
  FROM information_schema.columns WHERE table_name IN ('regions', 'departement', 'commune', 'population_commune', 'type_local', 'bien', 'vente', 'dvf_source') AND (lower(column_name) LIKE '%acqu%' OR lower(column_name) LIKE '%prenom%' OR lower(column_name) LIKE '%acheteur%' OR lower(column_name) LIKE '%buyer%')
)
SELECT table_name, column_name FROM s ORDER BY table_name, column_name
