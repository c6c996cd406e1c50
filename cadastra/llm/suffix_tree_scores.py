"""Score texts with a probabilistic suffix tree.

The tree predicts each character from the characters before it.  A context gets
a node only if it occurs often enough and if what follows it differs clearly from
what follows its own, shorter suffix; the longest suffix that has a node predicts
the next character.  Counts are gathered from the whole training corpus; each
node's distribution is smoothed with that of the next shorter context.

All contexts with the same last two characters form one branch.  Branches are
grown apart from each other, so the tree may become as large as the corpus asks
for and is never held in one place.

Texts are read as words between white space, A-Z as a-z, each word with one
space behind it, and an end.  As a yardstick, each text is also scored by how
often its words occur in the training texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Longest context in bytes.
DEPTH = 5
#: Least times that a context must occur to get a node, whatever the corpus's size.
LEAST = 8
#: Least gain in nats that a node must bring over its shorter context.
GAIN = 4.0
#: Weight of the shorter context's distribution, in characters.
SMOOTHING = 2.0
#: Words of at least this share of all words travel to every task, as do the most
#: frequent characters in context; texts look up the others where these lie.
FREQUENT, TRAVELLING = 2e-6, 1_000_000
#: Slots of a task's table of frequent characters in context, as a power of two.
SLOT_BITS = 21
#: Characters in context whose branches are grown in one go.
GROWN = 1 << 20

_END = np.uint64(0x5DEECE66D1234567)
_SPACED = text_bytes.spaced_words()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _read(data: np.ndarray, offsets: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with ends and their texts; characters in context and their texts."""
    n = len(offsets) - 1
    starts, ends, text = text_bytes.word_spans(data, offsets, _SPACED)
    words = text_bytes.span_hash(text_bytes.running_hash(data), starts, ends)
    places = np.searchsorted(text, np.arange(n), "right")
    words, owner = np.insert(words, places, _END), np.insert(text, places, np.arange(n))
    starts, ends = np.insert(starts, places, 0), np.insert(ends, places, 0)
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    source = np.arange(after[-1]) - np.repeat(after - lengths - starts, lengths)
    signs = _LOWER[np.append(data, 0)[np.minimum(source, len(data))]].astype(np.uint64)
    signs[after - 1] = np.where(words == _END, 10, 32)
    owners = np.repeat(owner, lengths)
    first = np.searchsorted(owners, np.arange(n))
    grams = signs.copy()
    for back in range(1, DEPTH + 1):
        earlier = np.zeros(len(signs), np.uint64)
        earlier[back:] = signs[:-back]
        for step in range(back):
            inside = first + step < np.append(first[1:], len(signs))
            earlier[(first + step)[inside]] = 0
        grams |= earlier << np.uint64(8 * back)
    return words, owner, grams, owners


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, at = np.unique(np.concatenate(keys), return_inverse=True)
    return joined, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _counted(batches):
    """Task: training count ``n`` and full count ``m`` of words and characters in context."""
    words, grams = ([], []), ([], [])
    for batch in batches:
        training = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, last, data, offsets in text_bytes.blocks(batch.column(0)):
            own, owner, signs, owners = _read(data, offsets)
            learned = training[first:last]
            marked = signs << np.uint64(1) | learned[owners].astype(np.uint64)
            for (keys, counts), new in ((words, own[learned[owner]]), (grams, marked)):
                new = np.sort(new)
                starts = np.flatnonzero(np.append(True, new[1:] != new[:-1])[:len(new)])
                keys.append(new[starts])
                counts.append(np.diff(np.append(starts, len(new))))
                if len(keys) > 8:
                    joined = _summed(keys, counts)
                    keys[:], counts[:] = [joined[0]], [joined[1]]
                    if len(joined[0]) > 4_000_000:
                        yield from _sums(words, grams)
                        for part in (*words, *grams):
                            part.clear()
    yield from _sums(words, grams)


def _sums(words, grams):
    if not words[0] and not grams[0]:
        return
    names = ["word", "key", "n", "m"]
    if words[0]:
        keys, counts = _summed(*words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ones(len(keys), bool)), pa.array(keys.view(np.int64)),
             pa.array(counts), pa.array(counts)], names)
    if grams[0]:
        keys, counts = _summed(*grams)
        learned = (keys & np.uint64(1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(keys), bool)), pa.array((keys >> np.uint64(1)).view(np.int64)),
             pa.array(counts * learned), pa.array(counts)], names)


def branch_chances(keys: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each key after the ``DEPTH`` bytes before it.

    ``keys`` are distinct and hold whole branches with their training counts
    ``n``; ``pairs`` counts each byte (column) after each other byte (row).
    Contexts of up to one byte always have a node.
    """
    levels, up = [(keys, n.astype(float))], []
    for level in range(DEPTH - 1, 1, -1):
        own, at = np.unique(levels[-1][0] & ((1 << 8 * (level + 1)) - 1), return_inverse=True)
        levels.append((own, np.bincount(at, levels[-1][1], len(own))))
        up.append(at)
    levels, up = levels[::-1], up[::-1]  # from the shortest context to the longest
    before, sign = levels[0][0] >> 8 & 255, levels[0][0] & 255
    up.insert(0, np.arange(len(before)))
    totals = pairs.sum(1)
    share = pairs[before, sign] / np.maximum(totals[before], 1)
    chance = (pairs.sum(0) + SMOOTHING / 256) / (pairs.sum() + SMOOTHING)
    chance = (pairs[before, sign] + SMOOTHING * chance[sign]) / (totals[before] + SMOOTHING)
    nodes = []
    for (own, count), at in zip(levels, up):
        contexts, place = np.unique(own >> 8, return_inverse=True)
        total = np.bincount(place, count, len(contexts))
        now, seen = count / np.maximum(total[place], 1), count > 0
        gain = np.bincount(place[seen], count[seen] * np.log(now[seen] / share[at][seen]),
                           len(contexts))
        nodes.append([contexts, place, total, (total >= LEAST) & (gain >= GAIN)])
        share = now
    for level in range(len(nodes) - 1, 0, -1):  # a node's own suffixes are nodes too
        contexts, _, _, kept = nodes[level]
        shorter = contexts[kept] & ((1 << 8 * (level + 1)) - 1)
        nodes[level - 1][3][np.searchsorted(nodes[level - 1][0], shorter)] = True
    for (_, count), at, (_, place, total, kept) in zip(levels, up, nodes):
        chance = chance[at]
        chance = np.where(kept[place], (count + SMOOTHING * chance) / (total[place] + SMOOTHING),
                          chance)
    return chance


def _grown(pairs):
    """Task: log probability of characters in context that come branch by branch."""
    def chances(table: pa.Table) -> pa.RecordBatch:
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        logs = np.log10(branch_chances(keys, n, pairs.value))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(table["m"].to_numpy()), pa.array(logs)], ["key", "m", "log"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= GROWN:
                table = pa.Table.from_batches(held)
                branch = table["branch"].to_numpy()
                whole = int(np.searchsorted(branch, branch[-1]))  # the last may go on
                if whole:
                    yield chances(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = 0
        if held:
            yield chances(pa.Table.from_batches(held))
    return run


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _listed(values: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _scored(shared):
    """Task: sums over frequent words and characters, and the others of each text."""
    def run(batches):
        (common, logs), (signs, chances) = shared.value
        keys = np.full(1 << SLOT_BITS, (1 << 64) - 1, np.uint64)
        values = np.zeros(1 << SLOT_BITS)
        slots = _slots(signs)
        keys[slots] = signs
        own = keys[slots] == signs  # of those that meet in a slot, one has it
        values[slots[own]] = chances[own]
        for batch in batches:
            for first, last, data, offsets in text_bytes.blocks(batch.column(1), 1 << 20):
                n = last - first
                words, owner, grams, owners = _read(data, offsets)
                slots = _slots(grams)
                out = values[slots]
                missed = np.flatnonzero(keys[slots] != grams)
                place, known = _found(signs, grams[missed])
                out[missed] = 0
                out[missed[known]] = chances[place[known]]
                far = missed[~known]
                place, known = _found(common, words)
                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.bincount(owner, minlength=n)),
                    pa.array(np.bincount(owner[known], minlength=n)),
                    pa.array(np.bincount(owner[known], logs[place[known]], n).astype(np.float64)),
                    pa.array(np.bincount(owners, out, n)), _listed(words[rare], owner[rare], n),
                    _listed(grams[far], owners[far], n)],
                    ["id", "n_tokens", "n_common", "common_logs", "sign_logs", "rare", "far"])
    return run


def _sorted(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values, of a small table (key, value)."""
    keys, values = (column.to_numpy() for column in frame.toArrow().columns)
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], values[order]


def text_scores(docs: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score all documents with a tree grown from those where ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    word counts) and ``score`` (log10 probability by the tree).  Null and empty
    texts consist of their end.  Without training texts all characters are
    equally likely.
    """
    spark = docs.sparkSession
    counts = stored(docs.select(text_column, F.coalesce(training, F.lit(False))).mapInArrow(
        _counted, "word boolean, key long, n long, m long").groupBy("word", "key").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m")), "counts")
    words = counts.where("word").select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= max(2.0, FREQUENT * total)).select(
        "word", F.log10(F.col("n") + 1))
    grams = counts.where("not word")
    pairs = np.zeros((256, 256))
    for pair, n in grams.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():
        pairs[pair >> 8, pair & 255] = n
    branch = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    chances = stored(
        grams.select(branch.alias("branch"), "key", "n", "m").repartition("branch")
        .sortWithinPartitions("branch")
        .mapInArrow(_grown(spark.sparkContext.broadcast(pairs)), "key long, m long, log double"),
        "chances")
    sizes = chances.groupBy("m").count().toPandas().sort_values("m", ascending=False)
    fit = sizes["m"][sizes["count"].cumsum() <= TRAVELLING]
    frequent = chances.where(F.col("m") >= int(fit.min())) if len(fit) else chances.limit(0)
    shared = spark.sparkContext.broadcast((_sorted(common), _sorted(frequent.select("key", "log"))))
    scored = stored(docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        _scored(shared), "id long, n_tokens long, n_common long, common_logs double, "
        "sign_logs double, rare array<long>, far array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    # The other words and characters look up their values where these lie.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    far = (scored.select("row", F.explode("far").alias("key")).join(chances.select("key", "log"), "key")
           .groupBy("row").agg(F.sum("log").alias("far_logs")))
    return scored.drop("rare", "far").join(rare, "row", "left").join(far, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("sign_logs") + F.coalesce("far_logs", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = text_scores(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
