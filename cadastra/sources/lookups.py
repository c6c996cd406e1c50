"""A layout of properties and sales for looking up a few communes or properties.

Properties are ordered by commune, then id; sales by the id of their property.
Each Parquet page then covers few communes or a narrow range of ids, and Spark skips
the pages a filter rules out.  Ids are scattered over the communes, so the property
files also have a Bloom filter on the id for each of their small row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract

#: Order of the rows of each table.
LOOKUP_ORDER = {"bien": ("id_commune", "id_bien"), "vente": ("id_bien",)}
#: Rows of a page and bytes of a row group: what a lookup reads at least.
PAGE_ROWS, GROUP_BYTES = 1_000, 16 << 20
#: Ids are looked up as at most so many ranges, found among so many cells.
RANGES, CELLS = 100, 50_000


def write_lookup_layout(frame: DataFrame, table: str, path: str,
                        page_rows: int = PAGE_ROWS, group_bytes: int = GROUP_BYTES) -> None:
    """Write ``bien`` or ``vente`` for lookups; all rows stay, repeated ones too.

    The number of files follows the shuffle setting.  A key that very many rows share
    is spread over several files.
    """
    files = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*LOOKUP_ORDER[table], "_row"]
    writer = (frame.withColumn("_row", F.monotonically_increasing_id())
              .repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_row").write
              .option("parquet.page.row.count.limit", page_rows)
              .option("parquet.block.size", group_bytes))
    if table == "bien":
        writer = (writer.option("parquet.bloom.filter.enabled#id_bien", "true")
                  .option("parquet.bloom.filter.adaptive.enabled", "true"))
    writer.parquet(path)


def id_ranges(ids: DataFrame, ranges: int = RANGES, cells: int = CELLS) -> list[tuple[int, int]]:
    """At most ``ranges`` ranges that cover all numbers of a one-column frame.

    They leave out the widest gaps.  However many ids there are, only the least and
    the greatest of each of ``cells`` equal cells reach the driver.
    """
    number = F.col(ids.columns[0])
    low, high = ids.agg(F.min(number), F.max(number)).first()
    if low is None:
        return []
    width = (high - low) // cells + 1
    found = (ids.where(number.isNotNull())
             .groupBy(F.floor((number - F.lit(low)) / F.lit(width)).alias("cell"))
             .agg(F.min(number).alias("low"), F.max(number).alias("high"))
             .orderBy("cell").toPandas())
    lows, highs = found["low"].to_numpy(np.int64), found["high"].to_numpy(np.int64)
    gaps = lows[1:] - highs[:-1]
    cuts = np.sort(np.argsort(-gaps, kind="stable")[:ranges - 1]) + 1
    return [(int(a[0]), int(b[-1])) for a, b in zip(np.split(lows, cuts), np.split(highs, cuts))]


def _within(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Whether a column lies in one of the ranges.

    Single numbers are compared for equality, which Bloom filters can answer.
    """
    number = F.col(column)
    parts = [number == low if low == high else number.between(low, high)
             for low, high in ranges] or [F.lit(False)]
    while len(parts) > 1:  # a flat tree: deep conditions slow the planner down
        parts = [parts[i] | parts[i + 1] if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def properties_in(spark: SparkSession, path: str, communes: Iterable[str]) -> DataFrame:
    """The stored properties of a few communes."""
    return (spark.read.schema(contract.SCHEMAS["bien"]).parquet(path)
            .where(F.col("id_commune").isin(list(communes))))


def rows_near(spark: SparkSession, table: str, path: str, ids: DataFrame) -> DataFrame:
    """The stored rows whose ``id_bien`` lies in the ranges around the given ids.

    Join them with the ids: rows of other properties may lie between.
    """
    return (spark.read.schema(contract.SCHEMAS[table]).parquet(path)
            .where(_within("id_bien", id_ranges(ids))))


def rows_read(filtered: DataFrame) -> int:
    """Rows that a filter on stored files has to read, after skipping groups and pages.

    Runs the filter and takes the count that Spark keeps for its file scan.
    """
    execution = filtered._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(scans.apply(i).metrics().apply("numOutputRows").value()
               for i in range(scans.length()) if scans.apply(i).metrics().contains("numOutputRows"))
