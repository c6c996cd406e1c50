"""Incremental line deduplication that can be undone.

An index keeps, for every line worth deduplicating, which documents hold it.
Cuckoo filters, one per shard of the key space, tell most new lines from known
ones without a look into the exact table; the exact table settles the rest and
makes it safe to take documents out again.  Lines found in many documents are
then dropped from all of them but the last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored
from cadastra.llm.cuckoo import CuckooFilter
from cadastra.session import new_work_path

#: Distinct lines that one shard's filter holds at first, about.
SHARD_LINES = 100_000

_SPACED = text_bytes.spaced_words()
_SECOND = text_bytes.mix(text_bytes._LETTERS)


def line_keys(data: np.ndarray, offsets: np.ndarray, least_chars: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line number in the text, two key hashes) of all long enough lines.

    A line's key is the line without white space at its ends, A-Z as a-z.
    """
    starts, ends, text = text_bytes.word_spans(data, offsets, _SPACED)
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    line = breaks[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    last = np.roll(first, -1)
    starts, ends, text, line = starts[first], ends[last], text[first], line[first]
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = chars[ends] - chars[starts] >= least_chars
    starts, ends, text, line = starts[long], ends[long], text[long], line[long]
    one = text_bytes.span_hash(text_bytes.running_hash(data), starts, ends)
    two = text_bytes.span_hash(text_bytes.running_hash(data, _SECOND), starts, ends)
    return text, line - breaks[offsets[text]], one.view(np.int64), two.view(np.int64)


def _references(least_chars: int):
    """Task: (key, check, id) for each document's distinct lines."""
    def run(batches):
        for batch in batches:
            for first, _, data, offsets in text_bytes.blocks(batch.column(1)):
                text, _, one, two = line_keys(data, offsets, least_chars)
                _, at = np.unique(text_bytes.mix(one.view(np.uint64) + text.astype(np.uint64)),
                                  return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[at]), pa.array(two[at]),
                     batch.column(0).take(pa.array(text[at] + first))], ["key", "check", "id"])
    return run


class LineIndex:
    """Which documents hold which lines, kept in a folder of the caller's choice.

    ``add`` and ``remove`` take documents in and out; each writes a further set
    of rows and a further version of the filters, so a stopped call leaves the
    index as it was.  Documents are told apart by their id; adding an id again
    without removing it first must not happen.  Rows with a null id are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, least_chars: int = 20):
        self.spark, self.path, self.least_chars = spark, path, least_chars
        self.changes: list[str] = []
        self.filters: DataFrame | None = None
        self.shards = 1

    def _references_of(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        return (docs.where(F.col(id_column).isNotNull())
                .select(F.col(id_column).cast("long"), text_column)
                .mapInArrow(_references(self.least_chars), "key long, check long, id long"))

    def _log(self, references: DataFrame, change: int) -> DataFrame:
        path = f"{self.path}/change-{len(self.changes)}"
        references.withColumn("change", F.lit(change)).write.parquet(path)
        self.changes.append(path)
        return self.spark.read.parquet(path)

    def references(self) -> DataFrame:
        """(key, check, id) for every line and document now in the index."""
        rows = self.spark.read.parquet(*self.changes)
        if len(self.changes) == 1:
            return rows.select("key", "check", "id")
        return (rows.groupBy("key", "check", "id").agg(F.sum("change").alias("n"))
                .where("n > 0").drop("n"))

    def counts(self) -> DataFrame:
        """Exact table: each line's number of documents and its largest id."""
        return self.references().groupBy("key", "check").agg(
            F.count("*").alias("n_docs"), F.max("id").alias("last"))

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(self.shards)))

    def _save(self, filters: DataFrame) -> None:
        self.filters = stored(filters, "filters")

    def _built(self) -> None:
        """Build all filters anew from the exact table."""
        keys = stored(self.counts().select("key").distinct(), "lines")
        self.shards = max(1, -(-keys.count() // SHARD_LINES))

        def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            own = CuckooFilter.sized(2 * len(rows))
            own.add(rows["key"].to_numpy())
            return pd.DataFrame({"shard": [key[0]], "table": [own.dumped()]})

        self._save(self._sharded(keys).groupBy("shard").applyInPandas(
            build, "shard long, table binary"))

    def _known(self, keys: DataFrame) -> DataFrame:
        """The keys that the filters may have seen before."""
        def probe(rows: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
            if not len(tables) or not len(rows):
                return rows[["key"]][:0]
            return rows[["key"]][CuckooFilter.loaded(tables["table"][0]).has(
                rows["key"].to_numpy())]
        return self._sharded(keys).groupBy("shard").cogroup(
            self.filters.groupBy("shard")).applyInPandas(probe, "key long")

    def _changed(self, keys: DataFrame, adding: bool) -> None:
        """Add distinct keys to the filters, or take them out."""
        def change(key: tuple, rows: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
            own = (CuckooFilter.loaded(tables["table"][0]) if len(tables)
                   else CuckooFilter.sized(2 * len(rows)))
            fits = True
            if len(rows):
                (fits := own.add(rows["key"].to_numpy())) if adding else own.remove(
                    rows["key"].to_numpy())
            return pd.DataFrame({"shard": [key[0]], "table": [own.dumped() if fits else None]})

        self._save(self._sharded(keys).groupBy("shard").cogroup(
            self.filters.groupBy("shard")).applyInPandas(change, "shard long, table binary"))
        if not self.filters.where("table is null").isEmpty():
            self._built()

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        """Take documents into the index."""
        found = self._references_of(docs, id_column, text_column).distinct()
        if self.filters is None:
            self._log(found, 1)
            self._built()
            return
        before = self.counts().select("key").distinct()
        keys = stored(found, "references").select("key").distinct()
        # Only lines that a filter may know are looked up in the exact table.
        known = self._known(keys).join(before, "key", "left_semi")
        new = stored(keys.join(known, "key", "left_anti"), "lines")
        self._log(found, 1)
        self._changed(new, adding=True)

    def remove(self, ids: DataFrame, id_column: str = "doc_id") -> None:
        """Take the documents with these ids out again, as if never added."""
        gone = ids.select(F.col(id_column).cast("long").alias("id")).distinct()
        lost = stored(self.references().join(gone, "id", "left_semi"), "removed")
        self._log(lost.select("key", "check", "id"), -1)
        left = self.counts().select("key").distinct()
        self._changed(stored(lost.select("key").distinct().join(left, "key", "left_anti"),
                             "lines"), adding=False)

    def dropped(self, least_docs: int = 3) -> DataFrame:
        """(id, keys): the lines that each document loses."""
        repeated = stored(self.counts().where(F.col("n_docs") >= least_docs), "repeated")
        return (self.references().join(repeated, ["key", "check"]).where("id < last")
                .groupBy("id").agg(F.collect_list("key").alias("keys")))


def _without(least_chars: int):
    """Task: texts without the given lines, with their line counts."""
    def run(texts: pa.Array, drop: pa.Array) -> pa.Array:
        if isinstance(texts, pa.ChunkedArray):
            texts, drop = texts.combine_chunks(), drop.combine_chunks()
        kept, lines, dropped = texts.to_pylist(), [], []
        for first, last, data, offsets in text_bytes.blocks(texts):
            total = np.concatenate(([0], np.cumsum(data == 10)))[offsets]
            lines.append(np.diff(total) + 1)
            lost = np.zeros(last - first, np.int64)
            part = drop.slice(first, last - first)
            owner = np.repeat(np.arange(last - first), part.value_lengths().fill_null(0))
            if len(owner):
                keys = part.flatten().to_numpy().view(np.uint64)
                text, line, one, _ = line_keys(data, offsets, least_chars)
                out = np.isin(text_bytes.mix(one.view(np.uint64) + text_bytes.mix(text.astype(np.uint64))),
                              text_bytes.mix(keys + text_bytes.mix(owner.astype(np.uint64))))
                text, line = text[out], line[out]
                lost = np.bincount(text, minlength=last - first)
                for i in np.unique(text):
                    gone = set(line[text == i].tolist())
                    kept[first + i] = "\n".join(
                        x for n, x in enumerate(kept[first + i].split("\n")) if n not in gone)
            dropped.append(lost)
        none = [np.zeros(0, np.int64)]
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(np.concatenate(none + lines)),
             pa.array(np.concatenate(none + dropped))], ["text", "n_lines", "n_dropped"])
    return run


def without_repeated_lines(docs: DataFrame, index: LineIndex, least_docs: int = 3,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop lines that at least ``least_docs`` indexed documents hold.

    Each such line stays in the document with the largest id.  Returns ``doc``,
    a struct of the input's columns, and ``lines``, a struct of the new
    ``text``, ``n_lines`` before and ``n_dropped``.  A null text stays null and
    counts as one empty line; rows with a null id keep all lines; rows that
    share an id are parts of one document.
    """
    cut = F.arrow_udf(_without(index.least_chars),
                      "struct<text: string, n_lines: long, n_dropped: long>")
    return (docs.select(F.struct("*").alias("doc"), F.col(id_column).cast("long").alias("id"))
            .join(index.dropped(least_docs), "id", "left")
            .select("doc", cut(F.col(f"doc.{text_column}"), "keys").alias("lines")))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop repeated lines from all documents and return a digest of what stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    index = LineIndex(spark, new_work_path(spark, "line-index"))
    index.add(docs)
    return without_repeated_lines(docs, index).select(
        "doc.doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"))
