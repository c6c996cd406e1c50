-- Allow-listed sale columns only.
SELECT source_row, code_departement, code_commune, code_type_local, type_local, no_voie, btq, type_de_voie, voie, code_postal, surface_carrez_du_1er_lot, surface_reelle_bati, nombre_pieces_principales, no_disposition, date_mutation, nature_mutation, valeur_fonciere, nombre_de_lots
FROM dvf_source
