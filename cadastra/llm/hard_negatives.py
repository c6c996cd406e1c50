"""Hard negatives for contrastive training, mined by exact integer scores.

Vectors are rounded to whole numbers, and a score is their inner product.  For
each anchor the sums of every subset of eight neighbouring dimensions are tabled
once.  A candidate is cut into bit planes, whose bytes select the sums: shifted
and added, they give the exact score without a single multiplication.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.components import stored
from cadastra.session import new_work_path

#: Anchors sent to the tasks at once, and anchors whose tables are used together.
ANCHORS, STRIP = 4096, 128
#: Components beyond this do not fit a 64-bit score.
LARGEST = 2.0 ** 54


def packed_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of whole numbers in two's complement, the sign plane first.

    ``values`` has a row for each vector and a multiple of eight columns; the
    result is indexed by plane, group of eight dimensions and vector.
    """
    top = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length()
    return np.stack([np.packbits((values >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for bit in range(top, -1, -1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sums of the anchors'
    components at the byte's set bits: indexed by group, byte and anchor."""
    groups = anchors.shape[1] // 8
    reach = int(np.abs(anchors).sum(1, dtype=np.float64).max(initial=0))
    kind = next((k for k in (np.int16, np.int32) if reach <= np.iinfo(k).max), np.int64)
    sums = np.zeros((groups, 256, len(anchors)), kind)
    parts = anchors.T.reshape(groups, 8, len(anchors)).astype(kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact inner product of every candidate (row) with every anchor (column)."""
    total = None
    for plane in planes:
        part = sums[0][plane[0]]
        for group in range(1, len(sums)):
            part += sums[group][plane[group]]
        if total is None:  # The plane of the signs counts below zero.
            total = -part.astype(np.int64)
        else:
            total <<= 1
            total += part
    return total


def _whole(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """A row of ``width`` whole numbers for each vector, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def _best(scored: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of the rows ``among``; of equal ones those that come first."""
    if len(among) > 8 * k:
        least = np.partition(scored[among], len(among) - k)[len(among) - k]
        among = among[scored[among] >= least]
    return among[np.argsort(-scored[among], kind="stable")[:k]]


def _task(anchors, width: int, scale: float, found):
    """Task: rows that ``found`` picks for each anchor out of each batch."""
    def run(batches):
        chunk = anchors.value
        tables = [(start, subset_sums(chunk["values"][start:start + STRIP]))
                  for start in range(0, len(chunk["id"]), STRIP)]
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            planes = packed_planes(_whole(batch.column("vector"), width, scale))
            rows = []
            for start, sums in tables:
                table = np.ascontiguousarray(scores(planes, sums).T)
                for i, scored in enumerate(table, start):
                    for place, chosen in found(chunk, i, ids, labels, scored):
                        rows.append((np.full(len(chosen), i), np.full(len(chosen), place),
                                     ids[chosen], scored[chosen]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*rows)],
                    ["anchor", "place", "id", "score"])
    return run


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: float = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Components x become floor(``scale`` * x).  An anchor's positives are the
    ``positives`` rows of its own label that score highest with it; negatives are
    rows of other labels that score between ``lowest`` and ``highest`` percent of
    the positive.  Higher scores come first, then smaller ids.  All rows are scored
    with all anchors: anchors go to the tasks in chunks of fixed size.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id, label or vector, or
    with components that are null, not finite or of 2^54 and more after scaling, take
    no part.  Shorter vectors count as filled up with zeros.  Rows that share an
    anchor's id are never its positives or negatives; other repeated ids are
    rows of their own.  No anchors, positives or negatives give no rows.
    """
    spark = vectors.sparkSession
    column = F.col(vector_column).cast("array<double>")
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    rows = vectors.where(sound).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        column.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        "id is not null and label is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(8, -(-width // 8) * 8)
    rows, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    def positives_of(chunk, i, ids, labels, scored):
        own = np.flatnonzero((labels == chunk["label"][i]) & (ids != chunk["id"][i]))
        yield 0, _best(scored, own, positives)

    def negatives_of(chunk, i, ids, labels, scored):
        bounds = [(place, -(-lowest * s // 100), highest * s // 100)
                  for place, s in chunk["positives"].get(i, ()) if s >= 0]
        if not bounds:
            return
        near = np.flatnonzero((scored >= min(x[1] for x in bounds))
                              & (scored <= max(x[2] for x in bounds))
                              & (labels != chunk["label"][i]) & (ids != chunk["id"][i]))
        near = near[np.argsort(-scored[near], kind="stable")]
        for place, low, high in bounds:
            first = np.searchsorted(-scored[near], -high)
            chosen = near[first:first + negatives]
            yield place, chosen[scored[chosen] >= low]

    out = new_work_path(spark, "hard-negatives")
    schema = "anchor long, place long, id long, score long"
    left = stored(anchors, "anchors").toLocalIterator()
    result = ("anchor_id long, positive_id long, rank int, negative_id long, "
              "positive_score long, negative_score long")
    spark.createDataFrame([], result).write.parquet(out)
    while part := list(islice(left, ANCHORS)):
        listed = pa.array([x["vector"] for x in part], pa.list_(pa.float64()))
        chunk = {"id": np.array([x["id"] for x in part]), "label": np.array([x["label"] for x in part]),
                 "values": _whole(listed, width, scale)}
        best = _ranked(rows.mapInArrow(_task(spark.sparkContext.broadcast(chunk), width, scale, positives_of),
                                       schema), positives).collect()
        chunk["positives"] = {}
        for x in best:
            chunk["positives"].setdefault(x["anchor"], []).append((x["rank"], x["score"]))
        ends = spark.createDataFrame(
            [(x["anchor"], x["rank"], int(chunk["id"][x["anchor"]]), x["id"], x["score"]) for x in best],
            "anchor long, place long, anchor_id long, positive_id long, positive_score long")
        found = _ranked(rows.mapInArrow(_task(spark.sparkContext.broadcast(chunk), width, scale, negatives_of),
                                        schema), negatives)
        (found.join(ends, ["anchor", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(out))
    return spark.read.schema(result).parquet(out)
