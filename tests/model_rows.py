"""Small hand-built models for check tests (all names are made up)."""

import datetime as dt
from decimal import Decimal

from cadastra import contract
from cadastra.sources.tables import Model


def frames(spark, **rows):
    """A model whose tables hold the given rows (other tables empty)."""
    out = {}
    for table in contract.TABLES:
        out[table] = spark.createDataFrame(rows.get(table, []),
                                           contract.SCHEMAS[table])
    return Model.from_frames(spark, out)


def clean_model(spark):
    """A small model that passes every check."""
    d = dt.date
    return frames(
        spark,
        region=[("11", "Ile"), ("84", "Rhone")],
        departement=[("75", "Paris", "11"), ("69", "Rhone", "84")],
        commune=[("75056", "75", "056", "Paris"), ("69381", "69", "381", "Lyon")],
        population_commune=[("75056", 2100000, 10000, 2110000),
                            ("69381", 500000, 5000, 505000)],
        type_local=[(1, "Maison"), (2, "Appartement")],
        bien=[(1, "75056", 3, None, "RUE", "A", "75001", None, Decimal("50.00"), 2, 2),
              (2, "69381", 5, None, "AV", "B", "69001", None, Decimal("90.00"), 4, 1)],
        vente=[(1, 1, 1, d(2020, 1, 2), "Vente", Decimal("500000.00"), 1),
               (2, 2, 1, d(2020, 6, 30), "Vente", Decimal("300000.00"), 0)],
    )
