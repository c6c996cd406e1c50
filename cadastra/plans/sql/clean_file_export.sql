-- Header and data lines of each exported clean file.
SELECT 'region' AS table_name, 'code_region;nom_region' AS header, CAST(COUNT(*) AS BIGINT) AS data_lines FROM regions
UNION ALL SELECT 'departement', 'code_departement;nom_departement;code_region', CAST(COUNT(*) AS BIGINT) FROM departement
UNION ALL SELECT 'commune', 'id_commune;code_departement;code_commune;nom_commune', CAST(COUNT(*) AS BIGINT) FROM commune
UNION ALL SELECT 'population_commune', 'id_commune;population_municipale;population_comptee_a_part;population_totale', CAST(COUNT(*) AS BIGINT) FROM population_commune
UNION ALL SELECT 'type_local', 'code_type_local;libelle_type_local', CAST(COUNT(*) AS BIGINT) FROM type_local
UNION ALL SELECT 'bien', 'id_bien;id_commune;numero_voie;btq;type_voie;voie;code_postal;surface_carrez;surface_reelle_bati;nombre_pieces_principales;code_type_local', CAST(COUNT(*) AS BIGINT) FROM bien
UNION ALL SELECT 'vente', 'id_vente;id_bien;numero_disposition;date_mutation;nature_mutation;valeur_fonciere;nombre_lots', CAST(COUNT(*) AS BIGINT) FROM vente
