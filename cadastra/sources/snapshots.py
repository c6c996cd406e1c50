"""Snapshots: versions of a model that readers see whole or not at all.

A snapshot lists, for each table, the folders whose rows make it up.  Folders are
written once and never changed: a new snapshot takes over the earlier folders of a
table, adds to them or leaves them out.  It exists from the moment its list is
complete, so a run that stops half-way leaves the earlier snapshot in place, and
folders that no snapshot lists are never read.  One writer at a time may commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra import contract
from cadastra.sources.paths import folder_names, path_exists

LOG = "_snapshots"
#: Tables written at the same time, so that small ones do not wait for each other.
WRITERS = 4
ENTRIES = ("version string, table_name string, folder string, row_count long, "
           "last_id long, delivery string")


def conform(frame: DataFrame, table: str) -> DataFrame:
    """The table with exactly the model's columns, order and types; tables that
    are not the model's stay as they are."""
    if table not in contract.SCHEMAS:
        return frame
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in contract.SCHEMAS[table].fields])


def latest(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot below ``root``, or None."""
    log = f"{root.rstrip('/')}/{LOG}"
    for version in reversed(folder_names(spark, log)):
        if path_exists(spark, f"{log}/{version}/_SUCCESS"):
            return version
    return None


def entries(spark: SparkSession, root: str, version: str | None = None) -> DataFrame | None:
    """What a snapshot (default: the newest) lists: one row per table and folder,
    with its rows, its largest id and the delivery that brought it."""
    version = version or latest(spark, root)
    if version is None:
        return None
    return spark.read.schema(ENTRIES).parquet(f"{root.rstrip('/')}/{LOG}/{version}")


def folders(spark: SparkSession, root: str) -> dict[str, list[str]] | None:
    """Paths of each table's folders in the newest snapshot; None without one."""
    listed = entries(spark, root)
    if listed is None:
        return None
    found: dict[str, list[str]] = {}
    for row in listed.select("table_name", "folder").orderBy("version", "folder").collect():
        found.setdefault(row["table_name"], []).append(f"{root.rstrip('/')}/{row['folder']}")
    return found


def _measured(spark: SparkSession, root: str, version: str, table: str, folder: str,
              schema: T.StructType, delivery: str | None) -> DataFrame:
    """The entry of one folder, from what it holds."""
    ids = [F.max(f.name) for f in schema.fields
           if f.name.startswith("id_") and isinstance(f.dataType, T.LongType)]
    last = F.greatest(*ids, F.lit(None)) if ids else F.lit(None)
    return (spark.read.schema(schema).parquet(f"{root}/{folder}")
            .agg(F.count(F.lit(1)).alias("row_count"), last.cast("long").alias("last_id"))
            .select(F.lit(version).alias("version"), F.lit(table).alias("table_name"),
                    F.lit(folder).alias("folder"), "row_count", "last_id",
                    F.lit(delivery).cast("string").alias("delivery")))


def commit(spark: SparkSession, root: str, replaced: Mapping[str, DataFrame] | None = None,
           added: Mapping[str, DataFrame] | None = None, delivery: str | None = None) -> str:
    """Write tables and make them visible together as a new snapshot.

    ``replaced`` tables consist of the given rows from now on; ``added`` rows join
    those that a table holds; other tables stay as they are.  ``delivery`` names what
    was added.  A folder that holds plain ``{table}.parquet`` tables and no snapshot
    yet counts as having them in its first one.
    """
    root = root.rstrip("/")
    replaced, added = dict(replaced or {}), dict(added or {})
    taken = folder_names(spark, f"{root}/{LOG}")
    version = f"{int(taken[-1]) + 1 if taken else 1:012d}"
    before = entries(spark, root)
    parts = []
    if before is not None:
        parts.append(before.where(~F.col("table_name").isin(list(replaced))))
    else:
        parts += [_measured(spark, root, version, t, f"{t}.parquet", contract.SCHEMAS[t], None)
                  for t in contract.TABLES
                  if t not in replaced and path_exists(spark, f"{root}/{t}.parquet")]

    def written(item) -> DataFrame:
        table, frame = item[0], conform(item[1], item[0])
        folder = f"{table}/{version}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(f"{root}/{folder}")
        return _measured(spark, root, version, table, folder, frame.schema, delivery)

    with ThreadPoolExecutor(WRITERS) as pool:
        parts += pool.map(written, [*replaced.items(), *added.items()])
    listed = parts[0]
    for part in parts[1:]:
        listed = listed.unionByName(part)
    listed.coalesce(1).write.parquet(f"{root}/{LOG}/{version}")
    return version


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every table before and after each snapshot, oldest first."""
    log = f"{root.rstrip('/')}/{LOG}"
    done = [f"{log}/{v}" for v in folder_names(spark, log)
            if path_exists(spark, f"{log}/{v}/_SUCCESS")]
    listed = (spark.read.schema(ENTRIES).parquet(*done)
              .select("*", F.regexp_extract(F.col("_metadata.file_path"), f"{LOG}/([0-9]+)/", 1)
                      .alias("snapshot")))
    own = F.max(F.when(F.col("version") == F.col("snapshot"), F.col("delivery")))
    steps = listed.groupBy("snapshot", "table_name").agg(
        F.sum("row_count").alias("rows_after"), own.alias("delivery"))
    before = F.lag("rows_after", 1, 0).over(Window.partitionBy("table_name").orderBy("snapshot"))
    return steps.select("snapshot", "delivery", "table_name", before.alias("rows_before"),
                        "rows_after").orderBy("snapshot", "table_name")
