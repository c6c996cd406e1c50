"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import new_work_path


#: Folders that ``stored`` wrote since the innermost ``settled`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(frame: DataFrame, label: str, key: str | None = None) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    The plan behind it ends there: later stages survive the loss of an
    executor without recomputing what came before.  A table stored by ``key`` stays
    where it lies when others are joined to it on that column; only they are moved.
    """
    spark = frame.sparkSession
    path = new_work_path(spark, label)
    if (written := _written.get()) is not None:
        written.append(path)
    if key is None:
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.bucketBy(buckets, key).option("path", path).saveAsTable(name, format="parquet")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only; the files stay
    return table


def settled(build: Callable[..., tuple[DataFrame, ...]], *args,
            keys: Sequence[str | None] = ()) -> list[DataFrame]:
    """Store the tables that ``build(*args)`` returns and free what it took on its way.

    The tables that ``build`` stored itself are removed.  Spark drops shuffle files
    once nothing on its driver refers to them, which a quiet driver notices late, so
    it is asked to look.  ``keys`` are the columns to store the tables by, if any.
    """
    written: list[str] = []
    before = _written.set(written)
    try:
        frames = build(*args)
    finally:
        _written.reset(before)
    results = [stored(frame, "settled", key) for frame, key in zip_longest(frames, keys)]
    spark = results[0].sparkSession
    del frames
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    spark._jvm.java.lang.System.gc()
    return results


def local_labels(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each of ``n`` nodes' component, for links in memory."""
    labels = np.arange(n)
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further
    return labels


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of a table of links."""
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest
    node reachable.

    Alternates the large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest node it knows, until every link
    points at a root.  Each step only takes minima and joins, so a node with
    very many links is never gathered in one place.  Links with a null end and
    links of a node to itself are ignored; no links give an empty result.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(high.alias("u"), low.alias("v")).distinct(),
                   "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(),
                       "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("root")))
