"""Near-duplicate embeddings, found by comparing tiles of vectors.

Vectors are turned onto their principal axes, so that the first coordinates say
most.  Tiles of vectors are compared on these first; what the other coordinates
could still add is bounded by their norms, and only pairs that can reach the
threshold are computed in full.  Vectors lie in tiles by their first coordinate,
and tiles too far apart on it are not compared at all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.components import components, local_labels, stored

#: Vectors in a tile, vectors compared with a tile at once, and leading coordinates.
TILE, STRIP, LEADING = 4096, 512, 16


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _products(batches):
    """Task: summed products of coordinates, for the principal axes."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, rows in batch.groupby("size"):
            unit = _unit(_matrix(rows["vector"]))
            totals[size] = totals.get(size, 0) + unit.T @ unit
    for size, total in totals.items():
        yield pd.DataFrame({"size": size, "place": np.arange(total.size), "total": total.ravel()})


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes for each length of vector, the strongest first."""
    sums = (vectors.select("size", "vector").mapInPandas(
        _products, "size int, place int, total double")
        .groupBy("size", "place").agg(F.sum("total").alias("total")).toPandas())
    return {int(size): np.linalg.eigh(rows.sort_values("place")["total"].to_numpy()
                                      .reshape(size, size))[1][:, ::-1]
            for size, rows in sums.groupby("size")}


def _compared(axes, threshold: float):
    """Group: links between the vectors of two tiles, or within one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        turn = axes.value[size]
        ids, unit = rows["vec"].to_numpy(), _unit(_matrix(rows["vector"]))
        turned = (unit @ turn).astype(np.float32)
        head = np.ascontiguousarray(turned[:, :LEADING])
        rest = np.sqrt(np.maximum(0, 1 - (head.astype(np.float64) ** 2).sum(1))).astype(np.float32)
        left = np.flatnonzero(rows["tile"].to_numpy() == rows["low"].to_numpy())
        right = np.flatnonzero(rows["tile"].to_numpy() == rows["high"].to_numpy())
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        count, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(left), STRIP):
            own = left[start:start + STRIP]
            other = right[start:] if within else right
            bound = head[own] @ head[other].T
            bound += rest[own][:, None] * rest[other]
            a, b = np.nonzero(bound >= threshold - 1e-4)
            a, b = own[a], other[b]
            if within:
                a, b = a[a < b], b[a < b]
            for cut in range(0, len(a), 200_000):
                x, y = a[cut:cut + 200_000], b[cut:cut + 200_000]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                x, y = x[near], y[near]
                count += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
                roots = local_labels(np.concatenate((np.arange(len(ids)), x)),
                                     np.concatenate((roots, y)), len(ids))
        found = np.flatnonzero(count)
        return pd.DataFrame({"vec": ids[found], "n_links": count[found], "root": ids[roots[found]]})
    return run


def embedding_classes(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    the vector stands for its component).  Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing, nor do vectors of
    different lengths with each other.
    """
    spark = vectors.sparkSession
    column = F.col(vector_column).cast("array<double>")
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    sound = column.isNotNull() & ~odd & F.exists(column, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.size(vector_column).alias("size")).where(sound)
    axes = _axes(rows)
    shared = spark.sparkContext.broadcast(axes)

    def leading(batches):
        for batch in batches:
            first = np.zeros(len(batch))
            for size, at in batch.groupby("size").indices.items():
                first[at] = _unit(_matrix(batch["vector"].iloc[at])) @ shared.value[size][:, 0]
            yield batch.assign(first=first)

    total = rows.count()
    tiles = total // TILE + 1
    tiled = stored(rows.mapInPandas(
        leading, "vec long, vector array<double>, size int, first double")
                   .repartitionByRange(tiles, "size", "first", "vec")
                   .withColumn("tile", F.spark_partition_id()), "tiles")
    # Unit vectors this similar are no further apart on any axis.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    edges = tiled.groupBy("size", "tile").agg(F.min("first").alias("from"), F.max("first").alias("to"))
    ahead = Window.partitionBy("size").orderBy("tile")
    spans = edges.withColumn("near", F.collect_list(F.struct("tile", "from")).over(
        ahead.rowsBetween(0, Window.unboundedFollowing)))
    pairs = spans.select("size", F.col("tile").alias("low"), F.explode(
        F.filter("near", lambda x: x["from"] <= F.col("to") + reach)).alias("other")).select(
        "size", "low", F.col("other.tile").alias("high"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))
    links = stored(tiled.drop("first").join(sides, ["size", "tile"]).groupBy("low", "high", "size").applyInPandas(
        _compared(shared, threshold), "vec long, n_links long, root long"), "links")
    counts = links.groupBy("vec").agg(F.sum("n_links").alias("n_links"))
    roots = components(links.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    return (vectors.select(F.col(id_column).alias("vec")).join(counts, "vec", "left")
            .join(roots.withColumnRenamed("node", "vec"), "vec", "left")
            .select(F.col("vec").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("root", "vec").alias("component_id"),
                    F.coalesce("root", "vec").eqNullSafe(F.col("vec")).alias("kept")))


def vector_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return embedding_classes(spark.read.parquet(f"{tables}/embeddings.parquet"))
