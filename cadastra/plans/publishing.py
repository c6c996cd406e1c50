"""Publishing and maintenance jobs over a folder of model tables.

Each job writes below a fresh folder of the session's shared working folder
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import maintenance as M
from cadastra.session import new_work_path
from cadastra.sources import clean_files as CF
from cadastra.sources import publish as P
from cadastra.sources.tables import Model

# Stand-in renumbering of the two Corsican departments used by the
# cascading-update job: old department code to new code.
CORSICA_RECODE = {"2A": "201", "2B": "202"}


def clean_file_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every model table as a clean file; header and lines per table."""
    model = Model(spark, data_dir)
    return CF.export_model(model.frames(), new_work_path(spark, "clean"))


def publish_model_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model as a new Parquet version; rows written per table."""
    model = Model(spark, data_dir)
    return P.publish_model(model.frames(), new_work_path(spark, "published"))


def fact_layout_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``vente`` by sale month, ordered by value; rows per month."""
    model = Model(spark, data_dir)
    return P.write_sale_layout(model["vente"], new_work_path(spark, "layout"))


def cascade_key_update_job(spark: SparkSession, data_dir: str,
                           mapping=None) -> DataFrame:
    """Recode departments in ``departement`` and in every ``commune`` row;
    both updated tables are written, the communes are returned."""
    model = Model(spark, data_dir)
    parent, child = M.cascade_key_update(
        model["departement"], "code_departement",
        model["commune"], "code_departement",
        CORSICA_RECODE if mapping is None else mapping)
    out = new_work_path(spark, "recoded")
    parent.write.parquet(f"{out}/departement")
    child.write.parquet(f"{out}/commune")
    return spark.read.parquet(f"{out}/commune")


def restrict_delete_job(spark: SparkSession, data_dir: str,
                        department: str = "2B") -> DataFrame:
    """Request deletion of every commune of ``department``; return the
    requested ids still referred to by properties or populations.

    The blocked list is written; the commune table without the requested
    rows is written only when nothing is blocked.
    """
    model = Model(spark, data_dir)
    commune = model["commune"]
    requested = (commune.where(F.col("code_departement") == F.lit(department))
                 .select("id_commune").distinct())
    blocked, remaining = M.restrict_delete(
        commune, "id_commune", requested,
        {"bien_rows": (model["bien"], "id_commune"),
         "population_rows": (model["population_commune"], "id_commune")})
    out = new_work_path(spark, "delete")
    blocked.write.parquet(f"{out}/blocked")
    if remaining is not None:
        remaining.write.parquet(f"{out}/commune")
    return spark.read.parquet(f"{out}/blocked").orderBy("id_commune")


def market_questions_batch_job(spark: SparkSession, data_dir: str
                               ) -> DataFrame:
    """Run the twelve market questions and publish each answer as its own
    table; returns one row per answer with its row count."""
    from cadastra.plans import analytics as A
    model = Model(spark, data_dir)
    out = new_work_path(spark, "answers")
    parts = []
    for i, (name, question) in enumerate(A.MARKET_QUESTIONS.items()):
        question(model).coalesce(1).write.parquet(f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("question"), "row_count",
                             F.lit(f"{out}/{name}").alias("path"),
                             F.lit(i).alias("_ord")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.orderBy("_ord").drop("_ord")

