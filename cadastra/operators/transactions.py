"""Sale lines joined into transactions.

The extract repeats a transaction's value on each of its lines, one per
property, so summing lines counts that value several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.normalise import PROPERTY_COLUMNS, SALE_COLUMNS

# Lines that agree on these columns belong to one transaction.
SHARED_COLUMNS = ("id_commune", "voie", "date_mutation", "nature_mutation",
                  "valeur_fonciere")
DWELLING_TYPES = (1, 2)


def sale_transactions(numbered: DataFrame) -> DataFrame:
    """One row per transaction of numbered, cleaned sale lines.

    Lines alike in every property and sale column are copies of one property
    and count once in ``nombre_biens``, ``nombre_logements`` and the built
    area; ``nombre_lignes`` counts them all.  Nulls equal each other.  Both
    groupings combine before their shuffle, so a transaction with very many
    lines is never gathered in one place.
    """
    details = [c for c in PROPERTY_COLUMNS + SALE_COLUMNS
               if c not in SHARED_COLUMNS]
    properties = numbered.groupBy(*SHARED_COLUMNS, *details).agg(
        F.min("id_vente").alias("id_vente"), F.count(F.lit(1)).alias("_lines"))
    return (properties.groupBy(*SHARED_COLUMNS).agg(
        F.min("id_vente").alias("id_vente"),
        F.sum("_lines").alias("nombre_lignes"),
        F.count(F.lit(1)).alias("nombre_biens"),
        F.count_if(F.col("code_type_local").isin(*DWELLING_TYPES))
        .alias("nombre_logements"),
        F.sum("surface_reelle_bati").cast("decimal(20,2)")
        .alias("surface_reelle_bati"))
        .select("id_vente", *SHARED_COLUMNS, "nombre_lignes", "nombre_biens",
                "nombre_logements", "surface_reelle_bati"))
