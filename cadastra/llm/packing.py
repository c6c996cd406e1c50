"""Pack documents into training batches with little padding.

All documents of a batch are padded to one length.  Lengths are therefore cut
into buckets, and dynamic programming over the histogram of all lengths finds
the bucket bounds with the least padding.  Within a bucket, each batch takes as
many documents as its token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.components import stored

#: Length buckets, and padded tokens that a batch may hold.
BUCKETS, BUDGET = 16, 32_768
#: Documents numbered by one task.
NUMBERED_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0))


def _rounded(length: Column) -> Column:
    """Lengths above 256 rounded up to one of 128 steps per doubling.

    This bounds the histogram to some thousand rows for any input.
    """
    step = F.pow(F.lit(2.0), F.floor(F.log2(length.cast("double"))) - 7)
    return F.when(length <= 256, F.greatest(length, F.lit(1))).otherwise(
        F.ceil(length / step) * step).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend; every document is padded to its bucket's bound.
    """
    n = len(lengths)
    held = np.concatenate(([0], np.cumsum(counts)))
    cost = np.concatenate(([0.0], np.full(n, np.inf)))
    origins = []
    for _ in range(min(buckets, n)):
        after, origin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        after[0] = 0
        for end in range(1, n + 1):
            total = cost[:end] + float(lengths[end - 1]) * (held[end] - held[:end])
            origin[end] = total.argmin()
            after[end] = total[origin[end]]
        cost = after
        origins.append(origin)
    bounds, end = [], n
    for origin in reversed(origins):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = origin[end]
    return bounds[::-1]


def packed_batches(docs: DataFrame, length: Column, id_column: str = "doc_id",
                   buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``padded_to``, ``batch`` and
    ``place`` in the batch.

    ``length`` gives a document's tokens; null counts as 0, and an empty
    document takes one padded token.  A document longer than the budget forms a
    batch of its own.  Rows that repeat an id are packed one by one.  No
    documents give an empty result.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"),
                               F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    sized = sized.withColumn("rounded", _rounded(F.col("n_tokens")))
    histogram = sized.groupBy("rounded").count().toPandas().sort_values("rounded")
    bounds = bucket_bounds(histogram["rounded"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bound = F.array_min(F.filter(F.array(*[F.lit(b) for b in bounds] or [F.lit(0)]).cast("array<long>"),
                                 lambda b: b >= F.col("rounded")))
    parts = int(histogram["count"].sum()) // NUMBERED_ROWS + 1
    sized = sized.select("id", "n_tokens", bound.alias("padded_to"),
                         F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    # Documents of a bucket are numbered part by part; the counts give each part its start.
    earlier = Window.partitionBy("padded_to").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sized.groupBy("padded_to", "part").count().select(
        "padded_to", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("padded_to", "part").orderBy(
        "n_tokens", "id")) - 1
    held = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_to")))
    return (sized.withColumn("number", number).join(starts, ["padded_to", "part"])
            .withColumn("number", F.col("number") + F.col("start"))
            .select(F.col("id").alias(id_column), "n_tokens", "padded_to",
                    F.concat_ws("-", "padded_to", F.floor(F.col("number") / held)).alias("batch"),
                    F.pmod("number", held).cast("long").alias("place")))


def document_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents by their number of words."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return packed_batches(docs, word_count(F.col("text")))
