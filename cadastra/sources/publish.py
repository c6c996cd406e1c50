"""Publishing the model: snapshots in Parquet, the warehouse namespace and the
month layout of the sale table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.sources import snapshots
from cadastra.sources.snapshots import conform
from cadastra.sources.tables import Model


def _counted(frame: DataFrame, table: str, order: int) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
        .select(F.lit(table).alias("table_name"), "row_count",
                F.lit(order).alias("_ord"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_model(frames: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Publish the seven tables as a new snapshot below ``root``.

    Readers see all seven new tables or, if the run stops, the earlier ones.
    Returns the rows written per table in model order.
    """
    spark = next(iter(frames.values())).sparkSession
    version = snapshots.commit(spark, root, {t: frames[t] for t in contract.TABLES})
    place = F.array_position(F.array(*[F.lit(t) for t in contract.TABLES]), F.col("table_name"))
    return (snapshots.entries(spark, root, version).orderBy(place)
            .select("table_name", "row_count"))


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest fully published version, or None."""
    return snapshots.latest(spark, root)


def read_published(spark: SparkSession, root: str) -> Model:
    """The model of the latest publication below ``root``."""
    if current_version(spark, root) is None:
        raise FileNotFoundError(f"nothing published below {root}")
    return Model(spark, root)


# The two fact tables are bucketed on the key they are joined on.
FACT_BUCKET_COLUMN = "id_bien"


def warehouse_schema_load(frames: Mapping[str, DataFrame], namespace: str,
                          location: str, buckets: int | None = None
                          ) -> DataFrame:
    """Reset ``namespace`` and create the seven typed tables.

    The namespace is dropped (catalog entries only: the tables are external,
    so no earlier files are deleted; a namespace holding managed tables is
    refused rather than emptied) and recreated; each table is written
    with the declared columns, order and types to a fresh folder below
    ``location``.  ``bien`` and ``vente`` are bucketed and sorted on
    ``id_bien`` into the same number of buckets, so a model read from the
    catalog (:func:`catalog_model`) joins them without shuffling either
    side.  Returns rows and columns per table.
    """
    spark = next(iter(frames.values())).sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:12]
    base = f"{location.rstrip('/')}/{namespace}-{run}"
    if spark.catalog.databaseExists(namespace):
        managed = [t.name for t in spark.catalog.listTables(namespace)
                   if t.tableType == "MANAGED"]
        if managed:
            raise ValueError(
                f"namespace {namespace!r} holds managed tables {managed}; "
                "resetting it would delete their files")
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")
    spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{base}'")
    parts = []
    for i, table in enumerate(contract.TABLES):
        frame = conform(frames[table], table)
        if table in contract.FACTS:
            # One task per bucket, so that each bucket is one file.
            frame = frame.repartition(buckets, FACT_BUCKET_COLUMN)
        writer = frame.write.format("parquet").option("path", f"{base}/{table}")
        if table in contract.FACTS:
            writer = (writer.bucketBy(buckets, FACT_BUCKET_COLUMN)
                      .sortBy(FACT_BUCKET_COLUMN))
        writer.saveAsTable(f"`{namespace}`.`{table}`")
        loaded = spark.table(f"`{namespace}`.`{table}`")
        parts.append(_counted(loaded, table, i).withColumn(
            "column_count", F.lit(len(loaded.columns)).cast("int")))
    return _stack(parts).orderBy("_ord").drop("_ord")


def catalog_model(spark: SparkSession, namespace: str) -> Model:
    """The model as loaded into ``namespace`` by :func:`warehouse_schema_load`.

    Reading through the catalog keeps the fact tables' bucketing, so the
    ``bien``-``vente`` join of the analyses needs no shuffle.
    """
    frames = {t: spark.table(f"`{namespace}`.`{t}`") for t in contract.TABLES}
    return Model.from_frames(spark, frames)


def write_sale_layout(vente: DataFrame, path: str,
                      partitions: int | None = None) -> DataFrame:
    """Write ``vente`` partitioned by sale month (``yyyy-MM``), rows ordered
    by value inside each month.

    Range partitioning on (month, value) spreads every month over several
    tasks, so a busy month is never one task, and each file covers a narrow
    value range whose Parquet statistics let value filters skip files.  A
    per-row position breaks ties in the range key, so a value (or a group of
    identical rows) held by a third of the table is still split.  Returns the
    rows per month read back from the written table.
    """
    spark = vente.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (vente.withColumn("sale_month",
                             F.date_format("date_mutation", "yyyy-MM"))
            .withColumn("_row", F.monotonically_increasing_id())
            .repartitionByRange(n, "sale_month", "valeur_fonciere", "_row")
            .sortWithinPartitions("sale_month", "valeur_fonciere", "_row")
            .drop("_row"))
    laid.write.mode("errorifexists").partitionBy("sale_month").parquet(path)
    return (spark.read.parquet(path).groupBy("sale_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy("sale_month"))
