"""Reproducible shuffle of a corpus into equal shards.

A keyed permutation takes each row's number in the table to its place in the
shuffled order, so no random keys are drawn and nothing is sorted globally.  The
place gives the shard and the slot within it, and the permutation runs backwards:
which row stands in a given slot is known without reading any shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.llm.components import stored
from cadastra.llm.text_bytes import mix
from cadastra.session import new_work_path

SHARDS = 16
ROUNDS = 8


class Permutation:
    """Keyed permutation of the numbers 0 to ``rows`` - 1.

    A Feistel network permutes all numbers of just enough bits; a number that it
    takes out of range goes through it again until it is back in range.  At least
    half of all numbers are in range, so two passes suffice on average.
    """

    def __init__(self, rows: int, seed: int = 0):
        bits = max(2, (rows - 1).bit_length())
        self.rows = rows
        self.low = np.uint64(bits // 2)
        self.masks = [np.uint64((1 << bits // 2) - 1), np.uint64((1 << bits - bits // 2) - 1)]
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(
            np.array([seed], np.int64).view(np.uint64)))

    def _passed(self, numbers: np.ndarray, order) -> np.ndarray:
        halves = [numbers & self.masks[0], numbers >> self.low]
        for i in order:
            one, other = i % 2, 1 - i % 2
            halves[one] = halves[one] ^ (mix(halves[other] + self.keys[i]) & self.masks[one])
        return halves[0] | halves[1] << self.low

    def _walked(self, numbers, order) -> np.ndarray:
        found = self._passed(np.asarray(numbers).astype(np.uint64), order)
        while len(outside := np.flatnonzero(found >= np.uint64(self.rows))):
            found[outside] = self._passed(found[outside], order)
        return found.astype(np.int64)

    def places(self, numbers) -> np.ndarray:
        """Place of each row number in the shuffled order."""
        return self._walked(numbers, range(ROUNDS))

    def numbers(self, places) -> np.ndarray:
        """Row number at each place: the way back."""
        return self._walked(places, range(ROUNDS)[::-1])


def _place(permutation: Permutation, number: Column) -> Column:
    return F.pandas_udf(lambda x: pd.Series(permutation.places(x.to_numpy())), "long")(number)


def write_shards(spark: SparkSession, table: str, path: str, shards: int = SHARDS,
                 seed: int = 0) -> DataFrame:
    """Write the Parquet table at ``table`` to ``path`` as shuffled shards.

    Rows are numbered as they stand in the table's files, taken in order of their
    paths, so the same files, ``shards`` and ``seed`` give the same shards on any
    cluster.  Shard sizes differ by one row at most.  Each shard is a folder
    ``shard=N`` whose files, read by name, hold its rows in slot order.

    Returns what was written: ``shard``, ``slot`` (from 0, without gaps) and ``doc``,
    a struct of all columns of the table, whatever their names.  Repeated rows and
    nulls are shuffled like others; an empty table gives no rows.
    """
    docs = spark.read.parquet(table)
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"),
                       place["row_index"].alias("row"))
    counts = stored(rows.groupBy("file").agg(F.count("*").alias("n")), "rows-per-file")
    # One row per file of the table.
    first = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    starts = stored(counts.select("file", first.alias("first")), "file-starts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    files = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    longest = max(1, -(-total // shards))
    shuffled = rows.join(starts, "file").select(
        "doc", _place(Permutation(total, seed), F.col("first") + F.col("row")).alias("place")).select(
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"), "doc")
    part = F.col("shard") * files + F.floor(F.col("slot") * files / longest)
    (shuffled.repartitionById(shards * files, part.cast("int"))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return spark.read.schema(T.StructType(sorted(
        shuffled.schema.fields, key=lambda x: x.name == "shard"))).parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard all documents; return where each went, with its size and checksum."""
    sharded = write_shards(spark, f"{tables}/documents.parquet", new_work_path(spark, "shards"))
    text = F.coalesce("doc.text", F.lit(""))
    return sharded.select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
