"""Find benchmark questions in documents, also with other numbers and names.

Texts are turned into templates: numbers, names and units become typed
placeholders.  Every run of five template words of a document is joined with
those of the benchmark.  Runs with names are also kept with the names as plain
words, so that texts in capitals or in small letters match too.  A document leaks
an item if it holds enough of the item's runs and fills its placeholders
consistently: the same value wherever the item repeats one.  Each place where an
item may stand is judged by itself, as a document may hold several versions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Words of a template window.
WINDOW = 5
#: Share of an item's windows that a document must hold, and share of the
#: item's placeholder values that it must fill in one way only.
COVERED, CONSISTENT = 0.8, 0.8
#: Measuring units and currencies that get a placeholder after a number.
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "cl", "l", "s", "sec", "min", "h",
         "hours", "minutes", "seconds", "days", "weeks", "months", "years", "meters", "metres",
         "miles", "feet", "inches", "pounds", "ounces", "liters", "litres", "dollars", "euros",
         "cents", "eur", "usd", "percent", "mph", "kmh")

_PLAIN = text_bytes.plain_words()
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?:\n\r\""]] = True
#: Placeholders of a number, a name and a unit.
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
#: Windows are sorted out by so many bits of their hash before the join.
SIEVE_BITS = 20


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(text_bytes.word_hashes(data, np.array([0, len(data)]), _PLAIN)[0])


def _small_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts in small letters, in all scripts; words stay words."""
    if not (data >= 0x80).any():
        return data, offsets  # hashes take A-Z as a-z
    texts = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))
    _, _, small, places = next(text_bytes.blocks(pc.utf8_lower(texts), 1 << 62))
    return small, places


def _held(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each span of bytes holds a marked one."""
    marked = np.flatnonzero(marks)
    return np.searchsorted(marked, ends) > np.searchsorted(marked, starts)


def template_windows(data: np.ndarray, offsets: np.ndarray, sieve: np.ndarray | None = None
                     ) -> tuple[np.ndarray, ...]:
    """(text, place, template, window hash, slots) of all template windows, or of those
    that pass the sieve.

    ``place`` is the number of the first word, the same for both forms of a
    window with names, and ``template`` the hash of the form with placeholders.
    ``slots`` has a row per window with the hash of the value behind each
    placeholder, 0 for a plain word.
    """
    starts, ends, text = text_bytes.word_spans(data, offsets, _PLAIN)
    small, places = _small_letters(data, offsets)
    words = text_bytes.word_hashes(small, places, _PLAIN)[0]
    number = _held(_DIGIT[data], starts, ends)
    letter = data[starts]
    capital = (letter >= 65) & (letter <= 90)
    wide = np.flatnonzero((letter == 0xC3) & (ends - starts > 1))
    capital[wide] = (data[starts[wide] + 1] >= 0x80) & (data[starts[wide] + 1] <= 0x9E)
    opening = np.ones(len(starts), bool)
    opening[1:] = (text[1:] != text[:-1]) | _held(_ENDS[data], ends[:-1], starts[1:])
    after = np.zeros(len(starts), bool)
    after[1:] = number[:-1] & ~opening[1:]
    units = _unit_hashes()
    unit = after & (units[np.minimum(np.searchsorted(units, words), len(units) - 1)] == words)
    kind = np.select([number, unit, capital & ~opening], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    windows, first = text_bytes.word_runs(np.where(kind > 0, kind, words), text, WINDOW)
    plain = np.where(kind == _NAME, np.uint64(0), kind)
    spelled, _ = text_bytes.word_runs(np.where(plain > 0, plain, words), text, WINDOW)
    rows, named = np.arange(len(first)), np.flatnonzero(spelled != windows)
    if sieve is not None:
        rows = rows[sieve[windows >> np.uint64(64 - SIEVE_BITS)]]
        named = named[sieve[spelled[named] >> np.uint64(64 - SIEVE_BITS)]]
    # Slots take the most room: windows that were sorted out get none.
    run, both = np.arange(WINDOW), np.concatenate((rows, named))
    slots = np.concatenate((np.where(kind > 0, words, np.uint64(0))[first[rows][:, None] + run],
                            np.where(plain > 0, words, np.uint64(0))[first[named][:, None] + run]))
    return (text[first[both]], first[both], windows[both],
            np.concatenate((windows[rows], spelled[named])), slots)


def _windows(sieve):
    """Task: (id, place, template, window, slots) for the windows that pass the sieve."""
    def run(batches):
        for batch in batches:
            for first, _, data, offsets in text_bytes.blocks(batch.column(1)):
                text, place, template, windows, slots = template_windows(
                    data, offsets, sieve and sieve.value)
                # Texts that share an id lie far apart.
                whole = text_bytes.span_hash(text_bytes.running_hash(data), offsets[:-1], offsets[1:])
                far = (whole >> np.uint64(40)).astype(np.int64) << 36
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + first)), pa.array(place + far[text]),
                     pa.array(template.view(np.int64)), pa.array(windows.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * WINDOW,
                                              slots.view(np.int64).ravel())],
                    ["id", "place", "template", "window", "slots"])
    return run


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", item_column: str = "item_id",
          item_text_column: str = "text") -> DataFrame:
    """(document, item) pairs where the document contains the benchmark item.

    With ``n_windows`` of the item, ``n_found`` of them in the document,
    ``covered`` (their ratio), ``consistent`` (share of the item's placeholder
    values with one counterpart) and ``changed`` (whether any value differs from
    the item's).  Null and empty texts and items of fewer than five words match
    nothing; rows that share an id are parts of one document or item.
    """
    spark = docs.sparkSession
    schema = "id long, place long, template long, window long, slots array<long>"
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), item_text_column
                             ).mapInArrow(_windows(None), schema)
    # At most 2 ** SIEVE_BITS numbers, however large the benchmark is.
    bits = items.select(F.shiftrightunsigned("window", 64 - SIEVE_BITS).alias("bit")
                        ).distinct().toPandas()["bit"].to_numpy(np.int64)
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[bits] = True
    found = docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        _windows(spark.sparkContext.broadcast(sieve)), schema)
    sizes = items.groupBy(F.col("id").alias("item")).agg(
        F.countDistinct("template").alias("n_windows"))
    same = F.size(F.filter(F.arrays_zip("slots", "filled"), lambda x: x.slots == x.filled))
    pairs = stored(found.select("id", "window", F.col("slots").alias("filled"), F.col("place").alias("at")).join(
        items.select(F.col("id").alias("item"), "template", "window", "slots", "place"), "window")
        .select("id", "item", "template", "slots", "filled", same.alias("same"),
                (F.col("at") - F.col("place")).alias("shift")), "matches")
    near = (pairs.groupBy("id", "item").agg(F.countDistinct("template").alias("n"))
            .join(sizes, "item").where(F.col("n") / F.col("n_windows") >= COVERED).drop("n"))
    # An item stands where its windows are shifted alike, up to words put in or left
    # out: overlapping spans of shifts, half an item wide.  The whole document (null)
    # counts as one more place, for items that are torn apart.
    step = F.greatest(F.col("n_windows") / 4, F.lit(1.0))
    span = F.floor(F.col("shift") / step)
    key = ["id", "item", "span"]
    alike = F.count("*").over(Window.partitionBy("id", "item", "shift"))
    placed = (pairs.join(near, ["id", "item"]).withColumn("alike", alike)
              .withColumn("span", F.explode(F.array(span, span - 1, F.lit(None).cast("long")))))
    # One row per place and window: of the shift most windows have, or for the whole
    # document the way of filling it nearest to the item's.
    here = F.col("span").isNotNull()
    best = placed.groupBy(*key, "template").agg(F.max(F.struct(
        F.when(here, F.col("alike")).otherwise(0).alias("alike"),
        F.when(here, F.col("shift")).otherwise(0).alias("shift"),
        "same", "slots", "filled")).alias("best"))
    totals = best.groupBy(*key).agg(F.count("*").alias("n_found"), F.min("best.same").alias("same"))
    slots = (best.select(*key, F.explode(F.arrays_zip("best.slots", "best.filled")).alias("slot"))
             .where("slot.slots <> 0")
             .groupBy(*key, F.col("slot.slots").alias("value"))
             .agg(F.min("slot.filled").alias("low"), F.max("slot.filled").alias("high"))
             .groupBy(*key).agg(F.avg((F.col("low") == F.col("high")).cast("int")).alias("consistent")))
    covered = F.col("n_found") / F.col("n_windows")
    slots = slots.select("id", "item", F.col("span").alias("_span"), "consistent")
    totals, slots = totals.alias("t"), slots.alias("s")
    judged = totals.join(slots, (F.col("t.id") == F.col("s.id")) & (F.col("t.item") == F.col("s.item"))
                         & F.col("t.span").eqNullSafe(F.col("s._span")), "left").select(
        "t.*", F.coalesce("s.consistent", F.lit(1.0)).alias("consistent"))
    return (judged.join(sizes, "item").where((covered >= COVERED) & (F.col("consistent") >= CONSISTENT))
            .groupBy("id", "item", "n_windows")
            .agg(F.max(F.struct("same", "n_found", "consistent")).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "n_windows",
                    F.col("best.n_found").alias("n_found"),
                    (F.col("best.n_found") / F.col("n_windows")).alias("covered"),
                    F.col("best.consistent").alias("consistent"),
                    (F.col("best.same") < WINDOW).alias("changed")))


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that contain an item of the benchmark, with the item."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                 spark.read.parquet(f"{tables}/benchmark.parquet"))
