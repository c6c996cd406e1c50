"""Remove passages that occur earlier in the corpus, byte by byte.

A byte goes if any string of ``LENGTH`` bytes over it also starts earlier.  Two
equal strings hold the same rarest piece (the one with the smallest hash), so
each text is cut into stretches whose strings share one such anchor.  Stretches
with equal anchors are brought together; equal stretches are settled at once,
and only where stretches share an anchor but differ are their single strings
compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Bytes of a repeated string, and of the pieces that may be its anchor.
LENGTH, PIECE = 100, 32
#: Strings in one stretch, at most.
STRETCH = 128

_SPREAD = text_bytes.mix(np.arange(1000, 1256, dtype=np.uint64))
_LOW = np.uint64(127)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start in the text, strings, anchor, content hash, periodic) of all stretches."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64, bool))
    sums = text_bytes.running_hash(data, _SPREAD)
    at = np.arange(len(data) - PIECE + 1)
    pieces = text_bytes.span_hash(sums, at, at + PIECE) & ~_LOW
    place = at.astype(np.uint64) & _LOW
    least = _least(pieces | place, LENGTH - PIECE + 1)
    other = _least(pieces | (_LOW - place), LENGTH - PIECE + 1)
    anchor, periodic = least & ~_LOW, (least & _LOW) != _LOW - (other & _LOW)
    sound = np.ones(len(anchor) + 1, bool)
    for end in offsets[1:]:  # no string crosses into the next text
        sound[max(0, end - LENGTH + 1):end] = False
    sound = sound[:-1]
    new = sound.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~sound[:-1]
    starts = np.flatnonzero(new)
    breaks = np.flatnonzero(new | ~sound)
    ends = np.append(breaks, len(anchor))[np.searchsorted(breaks, starts, "right")]
    parts = -(-(ends - starts) // STRETCH)
    # More strings than can share one piece: their anchor occurs again among them.
    again = np.repeat(ends - starts > LENGTH - PIECE + 1, parts)
    first = np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + (np.arange(len(first)) - first) * STRETCH
    ends = np.minimum(begin + STRETCH, np.repeat(ends, parts))
    odd = np.concatenate(([0], np.cumsum(periodic)))
    text = np.searchsorted(offsets, begin, "right") - 1
    return (text, begin - offsets[text], ends - begin, anchor[begin],
            text_bytes.span_hash(sums, begin, ends + LENGTH - 1),
            again | (odd[ends] > odd[begin]))


def _cut(batches):
    """Task: the stretches of each document."""
    for batch in batches:
        for first, _, data, offsets in text_bytes.blocks(batch.column(1), 1 << 20):
            text, start, strings, anchor, content, periodic = _stretches(data, offsets)
            # One number for three columns: these rows are most of what is shuffled.
            place = start.astype(np.int64) << 9 | strings.astype(np.int64) << 1 | periodic
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + first)), pa.array(place),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                ["id", "place", "anchor", "content"])


def _parts(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and strings of the stretches listed in a column of a batch."""
    listed = batch.column(column)
    row = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0))
    held = listed.flatten()
    return row, held.field(0).to_numpy(), held.field(1).to_numpy()


def _strings(batches):
    """Task: every single string of the stretches that need comparing."""
    for batch in batches:
        row, start, strings = _parts(batch, 2)
        for first, last, data, offsets in text_bytes.blocks(batch.column(1)):
            own = (row >= first) & (row < last)
            n, begin, owner = strings[own].astype(np.int64), start[own], row[own]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin, owner = np.repeat(begin, n) + within, np.repeat(owner, n)
            at = begin + offsets[owner - first]
            keys = text_bytes.span_hash(text_bytes.running_hash(data, _SPREAD), at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(owner)),
                 pa.array(begin.astype(np.int32))], ["key", "id", "start"])


def _kept(batches):
    """Task: what is left of each text without its repeated strings."""
    for batch in batches:
        row, start, strings = _parts(batch, 2)
        cuts = np.searchsorted(row, np.arange(len(batch) + 1))
        rows = []
        for i, text in enumerate(batch.column(1)):
            data = (text.as_py() or "").encode()
            own = slice(cuts[i], cuts[i + 1])
            gone = np.zeros(len(data) + 1, np.int32)
            np.add.at(gone, start[own], 1)
            np.add.at(gone, start[own] + strings[own] + LENGTH - 1, -1)
            gone = np.cumsum(gone[:-1]) > 0
            left = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), len(data) - len(left), spans, left))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
             pa.array(columns[3], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """Each document without the passages that occur earlier.

    Earlier means in a document with a smaller id, or before in the same text.
    Returns the id, ``n_bytes`` (UTF-8) before, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes, which a cut inside a
    character may leave invalid as UTF-8.  Null texts count as empty.  Ids must
    not repeat; a document without an id keeps its text.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = docs.where("id is not null")
    together = Window.partitionBy("anchor")
    before = F.lag("content").over(together.orderBy("content", "id", "place"))
    found = stored(
        texts.mapInArrow(_cut, "id long, place long, anchor long, content long")
        .withColumn("again", F.coalesce(before == F.col("content"), F.lit(False)))
        .withColumn("mixed", F.min("content").over(together) != F.max("content").over(together))
        .where("again or mixed or place % 2 = 1")
        .selectExpr("id", "int(place >> 9) AS start", "int(place >> 1 & 255) AS strings", "again"),
        "stretches")
    listed = F.collect_list(F.struct("start", "strings"))
    unclear = found.where("not again").groupBy("id").agg(listed.alias("parts"))
    earlier = F.lag("id").over(Window.partitionBy("key").orderBy("id", "start"))
    single = (texts.join(unclear, "id").select("id", "text", "parts")
              .mapInArrow(_strings, "key long, id long, start int")
              .withColumn("earlier", earlier).where("earlier is not null")
              .select("id", "start", F.lit(1).alias("strings")))
    gone = found.where("again").select("id", "start", "strings").unionByName(single).groupBy(
        "id").agg(listed.alias("parts"))
    nameless = docs.where("id is null").select("*", F.lit(None).cast(gone.schema["parts"].dataType))
    # United after the texts are cut: a union of the texts would keep Spark from
    # using one shuffle of them for both joins.
    kept = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return (texts.join(gone, "id", "left").select("id", "text", "parts").mapInArrow(_kept, kept)
            .union(nameless.mapInArrow(_kept, kept)).withColumnRenamed("id", id_column))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages from all documents; returns a digest of what stays."""
    kept = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
