"""Answer a batch of lookups: all properties of a few communes with their sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import new_work_path, staged
from cadastra.sources.lookups import (properties_in, rows_near, rows_read,
                                      write_lookup_layout)
from cadastra.sources.tables import Model

#: The first commune of each of these departments is looked up by default.
DEPARTMENTS = ("06", "13", "33", "59", "69")
ANSWER = ("id_commune", "id_bien", "code_type_local", "surface_reelle_bati", "id_vente",
          "date_mutation", "valeur_fonciere")


def first_communes(bien: DataFrame, prefixes: Sequence[str] = DEPARTMENTS) -> list[str]:
    """The smallest commune id of ``bien`` that begins with each prefix, if any."""
    found = bien.agg(*[F.min(F.when(F.col("id_commune").startswith(p), F.col("id_commune")))
                       for p in prefixes]).first()
    return [commune for commune in found if commune is not None]


def sales_of_communes(spark: SparkSession, folder: str, communes: Sequence[str]
                      ) -> tuple[DataFrame, DataFrame]:
    """(answer, shares) for the tables laid out below ``folder``.

    The answer has a row for each property and sale, and one without sale for an
    unsold property.  The shares tell how many of its stored rows each table read.
    """
    places = properties_in(spark, f"{folder}/bien", communes).select(*ANSWER[:4])
    found = staged(places, "looked-up")
    near = rows_near(spark, "vente", f"{folder}/vente", found.select("id_bien")).select(
        "id_bien", *ANSWER[4:])
    shares = [(table, spark.read.parquet(f"{folder}/{table}").count(), rows_read(lookup))
              for table, lookup in (("bien", places), ("vente", near))]
    share = F.col("rows_read") / F.greatest("rows_stored", F.lit(1))
    report = (spark.createDataFrame(shares, "table_name string, rows_stored long, rows_read long")
              .withColumn("share", share))
    return found.join(near, "id_bien", "left").select(*ANSWER), report


def property_lookup_layout_job(spark: SparkSession, data_dir: str,
                               communes: Sequence[str] | None = None) -> DataFrame:
    """Lay out properties and sales for lookups, then look up a few communes.

    The share of rows that the lookups read is written beside the two tables.
    """
    model = Model(spark, data_dir)
    out = new_work_path(spark, "lookups")
    for table in ("bien", "vente"):
        write_lookup_layout(model[table], table, f"{out}/{table}")
    if communes is None:
        communes = first_communes(model["bien"])
    answer, shares = sales_of_communes(spark, out, communes)
    shares.coalesce(1).write.parquet(f"{out}/shares")
    return answer
