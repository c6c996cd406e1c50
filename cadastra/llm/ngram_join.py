"""Classes of documents whose word shingles overlap: an exact Jaccard join.

Two sets that are similar enough differ in at most ``H`` shingles, where ``H``
follows from their sizes.  Hashing all possible shingles into more than ``H``
segments leaves at least one segment in which the two sets agree, so documents
only need comparing where the content of a segment is equal.  Sizes are handled
in bands; each band picks the cheaper of two indexes:

* every segment as a whole (``H + 1`` segments), or
* half as many segments, each cut in three and indexed once without each third,
  which also finds segments that differ in one shingle.

A segment without shingles says nothing and is not indexed.  Small documents
could lose a partner by that, so they are indexed under three independent
partitions; the chance of losing a pair right at the threshold is then below one
in a million.  Every candidate pair is checked on its full shingle sets.

Documents with equal shingle sets count as one node, however many they are.
Within a segment's group, one member is compared with all others first; only
documents left outside its component are compared further, so a large group of
copies costs about one comparison per document.  Two exact bounds spare most
comparisons between strongly edited copies: shingles that no other candidate has,
and a parity sketch.  The sketch holds one bit for each of 256 cells, whether the
set has an odd number of shingles there; two sets differ in at least as many
shingles as their sketches differ in bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import components, settled, stored

#: Width of a size band: its largest set over its smallest.
BAND = 1.3
#: Shingles that an indexed segment holds on average, at least.
CONTENT = 2.5
#: Up to so many segments, a document is indexed under all partitions.
FEW_SEGMENTS, PARTITIONS = 12, 3
#: Columns of the parity sketch, 64 cells each.
SKETCH = ("cells_0", "cells_1", "cells_2", "cells_3")
#: What bounds the similarity of a set to others.
BOUNDS = ("own", "size", *SKETCH)
#: Sets that a task remembers at most, to pass on each only once.
REMEMBERED = 1 << 18


@lru_cache(maxsize=None)
def _bands(percent: int, largest: int) -> np.ndarray:
    """First set size of each band."""
    step, firsts = max(BAND, 100 / percent), [1]
    while firsts[-1] <= largest:
        firsts.append(int(np.ceil(firsts[-1] * step)) + (firsts[-1] == 1))
    return np.array(firsts)


def _segments(first: int, last: int, percent: int) -> tuple[int, int]:
    """(segments, parts of each) that index the sets of one size band."""
    differ = (100 - percent) * 2 * last // (100 + percent)
    if percent / 100 * first / (differ + 1) >= CONTENT:
        return differ + 1, 1
    return (differ + 2) // 2, 3


def _signatures(items: np.ndarray, percent: int) -> list[np.ndarray]:
    """Index keys of one sorted shingle set."""
    size = len(items)
    if size * 100 // percent == size and size * percent > 100 * (size - 1):
        return []  # only an equal set is similar enough
    firsts = _bands(percent, 1 << (size * 100 // percent).bit_length())
    own = int(np.searchsorted(firsts, size, "right")) - 1
    found = []
    for band in (own, own + 1):
        if band > own and size * 100 // percent < firsts[band]:
            break
        parts, thirds = _segments(firsts[band], firsts[band + 1] - 1, percent)
        for turn in range(PARTITIONS if parts <= FEW_SEGMENTS else 1):
            place = items if not turn else np.sort(text_bytes.mix(items + np.uint64(turn)))
            n = parts * thirds
            cuts = np.searchsorted(
                (place >> np.uint64(32)) * np.uint64(n) >> np.uint64(32), np.arange(n + 1))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(text_bytes.mix(place))))
            held, content = np.diff(cuts), np.diff(sums[cuts])
            if thirds > 1:
                held = held.reshape(-1, thirds)
                content = content.reshape(-1, thirds)
                held = (held.sum(1, keepdims=True) - held).ravel()
                content = (content.sum(1, keepdims=True) - content).ravel()
            label = np.arange(n, dtype=np.uint64) + np.uint64((band * 8 + turn) << 32)
            found.append(text_bytes.mix(content + text_bytes.mix(label))[held > 0])
    return found


def _set_id(items: np.ndarray) -> int:
    """One number for a whole shingle set; 0 for the empty set."""
    if not len(items):
        return 0
    return int(text_bytes.mix(text_bytes.mix(items).sum(keepdims=True)
                              + np.uint64(len(items))).view(np.int64)[0])


def _described(words: int):
    """Task: id, set id and set size of each document."""
    def run(batches):
        for batch in batches:
            nodes, sizes = [], []
            for _, _, data, offsets in text_bytes.blocks(batch.column(1)):
                for items in text_bytes.shingle_sets(data, offsets, words):
                    nodes.append(_set_id(items))
                    sizes.append(len(items))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())],
                ["id", "node", "n_shingles"])
    return run


def _is_new(node: int, seen: set[int]) -> bool:
    """Whether a task should pass on a set: it has shingles and was not ``seen`` before.

    So a task moves few of many copies.  It may forget a set; a later step
    keeps one of those that are left.
    """
    if not node or node in seen:
        return False
    if len(seen) >= REMEMBERED:
        seen.clear()
    seen.add(node)
    return True


def _named(words: int):
    """Task: each new set's id with a text that has the set."""
    def run(batches):
        seen = set()
        for batch in batches:
            nodes = [_set_id(items) for _, _, data, offsets in text_bytes.blocks(batch.column(0))
                     for items in text_bytes.shingle_sets(data, offsets, words)]
            new = pa.array([_is_new(node, seen) for node in nodes], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), batch.column(0)], ["node", "text"]).filter(new)
    return run


def _indexed(words: int, percent: int):
    """Task: (key, node) for every index key of each new set."""
    def run(batches):
        seen = set()
        for batch in batches:
            for _, _, data, offsets in text_bytes.blocks(batch.column(0)):
                keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for items in text_bytes.shingle_sets(data, offsets, words):
                    if not _is_new(node := _set_id(items), seen):
                        continue
                    for found in _signatures(items, percent):
                        keys.append(found)
                        nodes.append(np.full(len(found), node))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.concatenate(nodes))], ["key", "node"])
    return run


def _sketch(items: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the shingles, as 64-bit numbers."""
    cells = 64 * len(SKETCH)
    held = np.bincount((items % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _listed(words: int):
    """Task: each document's set id with its shingles and their sketch."""
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_bytes.blocks(batch.column(0)):
                sets = text_bytes.shingle_sets(data, offsets, words)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                cells = np.stack([_sketch(items) for items in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(map(_set_id, sets)), pa.int64()),
                     pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                     *map(pa.array, np.ascontiguousarray(cells.T))],
                    ["node", "items", *SKETCH])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", shared)
            .where(F.col("shared") * (100 + percent)
                   >= (F.size("left") + F.size("right")) * percent)
            .select("a", "b"))


def shingle_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose Jaccard similarity is at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``words`` words, A-Z taken as a-z) and ``component_id``, the smallest id
    reachable through similar documents, itself included.  Null, empty and
    blank texts have no shingles and form a component each.  Rows that repeat
    an id are compared by their own texts.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(
        _described(words), "id long, node long, n_shingles long"), "sets")
    [roots] = settled(_roots, texts, words, percent)
    classes = (described.join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least = classes.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least"))
    return classes.join(least, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
        .alias("component_id"))


def _groups(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame]:
    """(key, node) for sets that share an index key, each once.

    Similar sets share many index keys.  Keys that the same sets share become one.
    """
    place = Window.partitionBy("key").orderBy("node")
    shared = (texts.select("text").mapInArrow(_indexed(words, percent), "key long, node long")
              .withColumn("first", F.first("node").over(place))
              .withColumn("next", F.lead("node").over(place))
              .where("next <> node or (next is null and node <> first)"))
    members = F.bit_xor(F.xxhash64("node")).over(Window.partitionBy("key"))
    return (shared.select(members.alias("key"), "node").distinct(),)


def _candidates(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(key, node) for sets that share an index key, and the shingles of these sets."""
    [groups] = settled(_groups, texts, words, percent)
    schema = ", ".join(["node long, items array<long>", *(f"{c} long" for c in SKETCH)])
    # Texts take less room than their shingles, so they are what is dealt by node, once.
    return groups, (texts.select("text").mapInArrow(_named(words), "node long, text string")
                    .join(groups.select("node").distinct(), "node", "left_semi")
                    .dropDuplicates(["node"]).select("text").mapInArrow(_listed(words), schema))


def _roots(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame]:
    """(node, root) for every set that is similar to another."""
    groups, sets = settled(_candidates, texts, words, percent, keys=(None, "node"))
    found = texts.sparkSession.createDataFrame([], "a long, b long")
    if groups.isEmpty():
        return (components(found),)
    groups = stored(groups.join(_own_shingles(sets, percent), "node"), "groups")
    return (_connected(groups, sets, found, percent),)


def _own_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, own, size, sketch): ``own`` shingles of a set no other candidate has.

    Sets that have too many of their own to be similar to any other are left out.
    """
    alone = (sets.select("node", F.explode("items").alias("item"))
             .groupBy("item").agg(F.min("node").alias("node"), F.max("node").alias("last"))
             .where("node = last").groupBy("node").agg(F.count("*").alias("own")))
    return (sets.select("node", F.size("items").cast("long").alias("size"), *SKETCH)
            .join(alone, "node", "left").fillna(0, "own").select("node", *BOUNDS)
            .where((F.col("size") - F.col("own")) * 100 >= F.col("size") * percent))


def _may_link(percent: int):
    """Whether two sets can be similar, given their sizes, own shingles and sketches."""
    most = (F.col("size") + F.col("other_size")) * (100 - percent)
    cells = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH)
    return (((F.col("own") + F.col("other_own")) * (100 + percent) <= most)
            & (cells * (100 + percent) <= most))


def _connected(groups: DataFrame, sets: DataFrame, found: DataFrame, percent: int
               ) -> DataFrame:
    """Compare the members of each group until no two could still be linked.

    The first member compared is the one with the fewest shingles of its own:
    among edited copies of one text, it is nearest to all others.  Each further
    round takes up members outside the first one's component, eight times as many
    per group as the round before, and compares them with every member of another
    component that they could be similar to.
    """
    first = F.min(F.struct("own", "node", "size", *SKETCH)).alias("first")
    turn = stored(groups.groupBy("key").agg(first, F.count("*").alias("members")).where("members > 1")
                  .select("key", "members", F.col("first.node").alias("other"),
                          *[F.col(f"first.{c}").alias(f"other_{c}") for c in BOUNDS]), "firsts")
    firsts, done, block, roots = turn, None, 1, None
    placed = groups.withColumn("root", F.col("node"))
    turn = turn.withColumn("other_root", F.col("other"))
    while True:
        pairs = (placed.join(turn, "key").where((F.col("root") != F.col("other_root")) & _may_link(percent))
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
                 .distinct())
        more = stored(_similar(pairs, sets, percent), "similar")
        if roots is None or not more.isEmpty():
            found = stored(found.unionByName(more), "similar")
            [roots] = settled(lambda: (components(found),))
        placed = (groups.join(roots, "node", "left")
                  .withColumn("root", F.coalesce("root", "node")))
        heads = (firsts.where("members > 2").join(roots, F.col("other") == F.col("node"), "left")
                 .select("key", F.coalesce("root", "other").alias("head"), "other_own"))
        # A partner has at least as many shingles of its own as the first member.
        reach = F.floor(F.col("size") * (100 - percent) / percent)
        left = placed.join(heads, "key").where(
            (F.col("root") != F.col("head")) & (F.col("own") + F.col("other_own") <= reach))
        if done is not None:
            left = left.join(done, ["key", "node"], "left_anti")
        turn = stored(left.withColumn("place", F.row_number().over(
            Window.partitionBy("key").orderBy("own", "node"))).where(F.col("place") <= block)
            .select("key", F.col("node").alias("other"), F.col("root").alias("other_root"),
                    *[F.col(c).alias(f"other_{c}") for c in BOUNDS]), "compared")
        if turn.isEmpty():
            return roots
        past = turn.select("key", F.col("other").alias("node"))
        done = past if done is None else done.unionByName(past)
        block *= 8


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copies among all documents: 3-word shingles, Jaccard of 0.9 or more."""
    return shingle_classes(spark.read.parquet(f"{tables}/documents.parquet"),
                           words=3, percent=90)
