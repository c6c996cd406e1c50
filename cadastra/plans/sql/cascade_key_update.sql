-- Communes with the Corsican department codes recoded (2A to 201, 2B to 202).
SELECT id_commune,
       CASE code_departement WHEN '2A' THEN '201' WHEN '2B' THEN '202' ELSE code_departement END
         AS code_departement,
       code_commune, nom_commune
FROM commune
