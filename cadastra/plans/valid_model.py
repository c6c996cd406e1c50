"""Publishing the valid part of a damaged model.

Tables are judged parents first.  A row is valid if it breaks no declared rule and
its parents are valid; a parent that goes therefore takes its children with it.
Every row that stays behind is kept in quarantine with all the reasons for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import quality as Q
from cadastra.session import new_work_path, staged
from cadastra.sources import snapshots
from cadastra.sources.snapshots import conform
from cadastra.sources.tables import Model

QUARANTINE = "quarantine_"


def _judged(frame: DataFrame, table: str, valid: dict[str, DataFrame]) -> DataFrame:
    """Each distinct row with its number of copies and what is wrong with it.

    ``valid`` holds the valid rows of the tables before this one.
    """
    name = contract.PRIMARY_KEYS[table]
    broken = [F.when(condition, F.lit(f"{column}: {rule}"))
              for column, rule, condition in Q.column_rules(frame, table)]
    broken.append(F.when(Q.blank_key(frame, name), F.lit(f"{name}: blank_key")))
    rows = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("copies"))
    for i, rel in enumerate(r for r in contract.RELATIONS if r.child == table):
        # Valid keys are unique, so that no row is multiplied.
        parents = valid[rel.parent].select(F.col(rel.parent_column).alias(f"_p{i}"))
        rows = rows.join(parents, F.col(rel.child_column) == F.col(f"_p{i}"), "left")
        missing = F.col(f"_p{i}").isNull()
        if rel.optional:
            missing &= F.col(rel.child_column).isNotNull()
        broken.append(F.when(missing, F.lit(f"{rel.child_column}: no_valid_{rel.parent}")))
    return rows.select(*frame.columns, "copies", F.array_compact(F.array(*broken)).alias("reasons"))


def split_model(model: Model) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """The valid rows and the quarantined rows of each table, and their numbers.

    Quarantined rows carry ``reasons``.  Rows alike in every column count once.
    Of several valid rows with one primary key none is published.
    """
    valid: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    counts = []
    for place, table in enumerate(contract.TABLES):
        key = contract.PRIMARY_KEYS[table]
        judged = staged(_judged(conform(Q.table_or_empty(model, table), table), table, valid),
                        f"judged-{table}")
        sound = judged.where(F.size("reasons") == 0)
        shared = staged(sound.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                        .select(F.col(key).alias("_shared")), f"shared-{table}")
        columns = contract.COLUMNS[table]
        same = F.col(key) == F.col("_shared")
        valid[table] = sound.join(shared, same, "left_anti").select(columns)
        clashes = sound.join(shared, same, "left_semi").withColumn(
            "reasons", F.array(F.lit(f"{key}: shared_key")))
        quarantined[table] = judged.where(F.size("reasons") > 0).unionByName(clashes).select(
            *columns, "reasons")
        copies = judged.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
                            F.count(F.lit(1)).alias("rows_distinct"))
        counts.append(copies.select(F.lit(place).alias("place"), F.lit(table).alias("table_name"),
                                    "rows_read", "rows_distinct"))
    stacked = counts[0]
    for count in counts[1:]:
        stacked = stacked.unionByName(count)
    return valid, quarantined, stacked


def publish_valid_model(model: Model, root: str) -> DataFrame:
    """Publish the valid rows of ``model`` below ``root``.

    The seven tables and their quarantines (``quarantine_{table}``) become visible
    together.  Returns per table ``rows_read``, ``rows_published``,
    ``rows_repeated`` (further copies of a row) and ``rows_quarantined``.
    """
    spark = model.spark
    valid, quarantined, read = split_model(model)
    version = snapshots.commit(spark, root, {
        **valid, **{QUARANTINE + t: f for t, f in quarantined.items()}})
    written = snapshots.entries(spark, root, version)

    def rows(prefix: str, name: str) -> DataFrame:
        return written.select(F.col("table_name").alias("_t"), F.col("row_count").alias(name)).join(
            read.select((F.concat(F.lit(prefix), "table_name")).alias("_t"), "table_name"), "_t").drop("_t")
    return (read.join(rows("", "rows_published"), "table_name")
            .join(rows(QUARANTINE, "rows_quarantined"), "table_name").orderBy("place")
            .select("table_name", "rows_read", "rows_published",
                    (F.col("rows_read") - F.col("rows_distinct")).alias("rows_repeated"),
                    "rows_quarantined"))


def publish_valid_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid part of the model tables; rows per table."""
    return publish_valid_model(Model(spark, data_dir), new_work_path(spark, "valid-model"))
