"""Toxicity scores that see through disguised words.

Insults are often written as ``1d10t``, ``i d i o t`` or ``idiooot``.  Each such
word is taken as the noisy form of a plain one: a lattice holds the letters that
each sign may stand for, and a Viterbi search under a character language model
finds the likeliest plain word.  Texts are scored on the words as written and
on the restored ones.

What counts as toxic is learned from labelled documents: word beginnings that
occur in toxic documents and hardly elsewhere, chosen so that copies of a toxic
text add little, and a logistic curve over the evidence they give.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import text_bytes
from cadastra.llm.components import stored

#: Lengths in bytes of the word beginnings looked at, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Letters of a word looked for among letters with spaces between.
LONGEST = 24
#: One of so many texts is looked at first, for features that clean texts rule out.
FIRST_LOOK = 8
#: A feature is this much likelier in toxic texts than in clean ones, at least.
LEAST_ODDS = 20
#: Binary logarithm of the bits that tell which texts may be toxic, at most.
FILTER_BITS = 26
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.7

#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_PLAIN = text_bytes.plain_words()
_SPACED = text_bytes.spaced_words()
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in SIGNS]] = True
_RUNS = re.compile(r"(.)\1*", re.S)


def _codes(word: str) -> list[int]:
    return [ord(c) - 96 if "a" <= c <= "z" else 0 for c in word]


def restore(word: str, model: np.ndarray) -> str:
    """Likeliest plain form of a disguised word.

    ``model`` holds log probabilities of a letter after the two before it, as
    an array of 27 x 27 x 27 (0: a word's end or any other character).  Runs of
    three or more equal characters may stand for one or two of them.
    """
    paths = {(0, 0): (0.0, "")}
    for run in _RUNS.finditer(word.lower()):
        char, n = run[1], len(run[0])
        for times in [(n,)] if n < 3 else [(1, 2)]:
            after: dict = {}
            for letter in SIGNS.get(char, char):
                code = _codes(letter)[0]
                for count in times:
                    for (one, two), (total, text) in paths.items():
                        for _ in range(count):
                            total += model[one, two, code]
                            one, two = two, code
                        if (one, two) not in after or after[one, two][0] < total:
                            after[one, two] = (total, text + letter * count)
        paths = after
    return max((total + model[one, two, 0], text) for (one, two), (total, text)
               in paths.items())[1]


def _disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """(text number, word) for words with signs or runs, and for letters with spaces between."""
    starts, ends, text = text_bytes.word_spans(data, offsets, _SPACED)
    letter, sign = _LETTER[data], _SIGN[data]
    odd = np.zeros(len(data) + 1, np.int32)
    odd[2:-1] = letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    odd = np.cumsum(odd)
    letters, signs = (np.concatenate(([0], np.cumsum(x))) for x in (letter, sign))
    found = [(int(text[i]), data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace"))
             for i in np.flatnonzero(((odd[ends - 1] > odd[starts]) | (signs[ends] > signs[starts]))
                                     & (letters[ends] > letters[starts]))]
    alone = np.flatnonzero((ends - starts == 1) & (letter | sign)[starts])
    if len(alone):
        breaks = np.flatnonzero((np.diff(alone) > 1) | np.diff(text[alone]).astype(bool)) + 1
        for run in np.split(alone, breaks):
            if len(run) > 3:
                found.append((int(text[run[0]]),
                              " ".join(data[starts[run]].tobytes().decode("ascii"))))
    return found


def _meant(word: str, model: np.ndarray) -> str:
    """Plain words that a disguised one may stand for.

    Letters with spaces between do not show where a word begins, so one may begin
    at each of them.
    """
    plain = restore(word.replace(" ", ""), model)
    return " ".join(plain[i:i + LONGEST] for i in range(len(plain))) if " " in word else plain


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of whole words and word beginnings, their texts, and words a text."""
    starts, ends, text = text_bytes.word_spans(data, offsets, _PLAIN)
    sums = text_bytes.running_hash(data)
    hashes, owners = [text_bytes.span_hash(sums, starts, ends)], [text]
    for n in BEGINNINGS:
        long = np.flatnonzero(ends - starts > n)
        hashes.append(text_bytes.span_hash(sums, starts[long], starts[long] + n))
        owners.append(text[long])
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(
        text, minlength=len(offsets) - 1)


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [text.encode() for text in texts]
    return (np.frombuffer(b"".join(parts), np.uint8),
            np.cumsum([0, *map(len, parts)]).astype(np.int64))


@dataclass
class ToxicityModel:
    """What ``learn`` found: small arrays that travel with every task."""

    letters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]

    def written(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed weights of the toxic words in each text as it is written."""
        n = len(offsets) - 1
        may = np.zeros(1 << 16, bool)
        may[self.features >> np.uint64(48)] = True
        hashes, owners, _ = _features(data, offsets)
        near = np.flatnonzero(may[hashes >> np.uint64(48)])
        if not len(near):
            return np.zeros(n)
        at = np.minimum(np.searchsorted(self.features, hashes[near]), len(self.features) - 1)
        hit = self.features[at] == hashes[near]
        return np.bincount(owners[near][hit], self.weights[at[hit]], n)

    def evidence(self, data: np.ndarray, offsets: np.ndarray, cache: dict) -> np.ndarray:
        """Summed weights of the toxic words in each text, restored words included.

        A restored word adds what it tells beyond the word as written, so that
        ``word!`` counts no more than ``word``.
        """
        total = self.written(data, offsets)
        found = _disguised(data, offsets)
        if not found:
            return total
        if len(cache) > 100_000:
            cache.clear()
        new = sorted({word for _, word in found} - cache.keys())
        if new:
            meant = self.written(*_bytes([_meant(word, self.letters) for word in new]))
            cache.update(zip(new, np.maximum(meant - self.written(*_bytes(new)), 0)))
        return total + np.bincount([i for i, _ in found], [cache[word] for _, word in found],
                                   len(total))

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        slope, start = self.curve
        return 1 / (1 + np.exp(-(slope * np.log1p(evidence) + start)))


def _letter_counts(batches):
    """Task: how often each letter follows the two before it."""
    triples = np.zeros(27 ** 3, np.int64)
    for batch in batches:
        for _, _, data, _ in text_bytes.blocks(batch.column(0)):
            codes = np.where(_LETTER[data], (data & 31).astype(np.int64), 0)
            triples += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:],
                                   minlength=27 ** 3)
    seen = np.flatnonzero(triples)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(triples[seen])], ["key", "n"])


def _feature_counts(batches):
    """Task: in how many texts each feature occurs."""
    for batch in batches:
        for _, _, data, offsets in text_bytes.blocks(batch.column(0)):
            hashes, owners, _ = _features(data, offsets)
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            keys, n = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)],
                                             ["key", "n"])


def _may_be_in(digests: DataFrame, count: int) -> Column:
    """Whether the column ``digest`` may be one of the ``count`` given ``digests``.

    Each of these sets the bit that its first bits name, so all of them pass, and few
    others do.  Those that do not pass need not move for a join.
    """
    size = min(FILTER_BITS, max(15, (16 * count).bit_length()))
    slot = F.shiftrightunsigned("digest", 64 - size)
    parts = (digests.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(32767).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit")).collect())
    bits = np.zeros((1 << size - 15, 4096), np.uint8)
    for part, found in parts:
        bits[part] = np.frombuffer(found, np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def passes(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return passes(slot)


def _found(features: np.ndarray):
    """Task: places in ``features`` of those that each text holds."""
    may = np.zeros(1 << 16, bool)
    may[features >> np.uint64(48)] = True

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_bytes.blocks(batch.column(1)):
                hashes, owners, _ = _features(data, offsets)
                near = may[hashes >> np.uint64(48)]
                hashes, owners = hashes[near], owners[near]
                at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
                hit = features[at] == hashes
                pairs = np.unique(owners[hit] * len(features) + at[hit])
                cuts = np.searchsorted(pairs, np.arange(last - first + 1) * len(features))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(
                        pa.array(cuts.astype(np.int32)),
                        pa.array((pairs % len(features)).astype(np.int32)))],
                    ["digest", "features"])
    return run


def _held(texts: DataFrame, marks: DataFrame, features: np.ndarray) -> DataFrame:
    """The label of each labelled text and which of the ``features`` it holds."""
    return (texts.select("digest", "text")
            .mapInArrow(_found(features), "digest long, features array<int>")
            .join(marks, "digest").dropDuplicates(["digest"]).select("toxic", "features"))


def _clean_counts(held: DataFrame, n: int) -> np.ndarray:
    """In how many clean texts each of ``n`` features occurs."""
    counts = np.zeros(n)
    for feature, found in (held.where("toxic = 0").select(F.explode("features").alias("feature"))
                           .groupBy("feature").count().collect()):
        counts[feature] = found
    return counts


def _of_texts(column) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features of a column of feature lists."""
    return np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy())), \
        column.flatten().to_numpy()


def _support(rank: np.ndarray):
    """Task: what each feature adds to marking the toxic texts that hold it.

    A text counts a third less with each feature of a better ``rank`` that it holds,
    so words that only copies of one toxic text share are soon worth nothing.
    Features of a negative rank are left out.
    """
    def run(batches):
        total = np.zeros(len(rank))
        for batch in batches:
            texts, features = _of_texts(batch.column(0))
            ranked = rank[features] >= 0
            texts, features = texts[ranked], features[ranked]
            order = np.lexsort((rank[features], texts))
            texts, features = texts[order], features[order]
            place = np.arange(len(texts)) - np.searchsorted(texts, texts)
            total += np.bincount(features, (2 / 3) ** place, len(rank))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         ["feature", "support"])
    return run


def _evidence_of(weights: np.ndarray):
    """Task: the logarithm of each text's evidence, to three places, with its label."""
    def run(batches):
        for batch in batches:
            texts, features = _of_texts(batch.column(1))
            evidence = np.bincount(texts, weights[features], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.round(np.log1p(evidence), 3))], ["toxic", "x"])
    return run


def _curve(x: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on ``x``, lightly regularised; ``n`` texts a row."""
    x = np.stack((x, np.ones(len(x))), 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (n * (toxic - p)) - 0.05 * w
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w += np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from all labelled documents; equal texts count once.

    Labels that are null, or whose document is missing, are passed over.  With
    no toxic or no clean document to learn from, every text scores low.

    Only features in at least one of 500 toxic texts can be chosen, so what the
    driver holds depends on the length of texts and not on their number.  A feature
    that is too common in a part of the clean texts is too common in all of them, so
    a first look at a part spares most features the count over all texts.
    """
    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text")).select(
        "id", "text", F.xxhash64("text").alias("digest"))
    labelled = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
                .select(F.col(id_column).alias("id"),
                        (F.col(label_column).cast("int") != 0).cast("int").alias("toxic")))
    marks = stored(texts.select("id", "digest").join(labelled, "id")
                   .groupBy("digest").agg(F.max("toxic").alias("toxic")), "labelled")
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    letters = np.full(27 ** 3, 0.1)
    for key, n in (texts.select("text").mapInArrow(_letter_counts, "key long, n long")
                   .groupBy("key").agg(F.sum("n")).collect()):
        letters[key] += n
    letters = letters.reshape(27, 27, 27)
    letters = np.log(letters / letters.sum(2, keepdims=True))
    least = max(2.0, 0.002 * n_toxic)
    bad = marks.where("toxic = 1")
    toxic_texts = (texts.where(_may_be_in(bad, n_toxic)).join(bad, "digest")
                   .dropDuplicates(["digest"]).select("text"))
    found = (toxic_texts.mapInArrow(_feature_counts, "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3.0, least))
             .toPandas())
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, toxic = keys[order], found["n"].to_numpy(float)[order]
    nothing = ToxicityModel(letters, keys[:0], np.zeros(0), (0.0, -3.0))

    def telling(clean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        odds = (toxic + 0.5) / (clean + 0.5) * ((n_clean + 1) / (n_toxic + 1))
        gain = toxic - 3 * clean
        return np.flatnonzero((odds >= LEAST_ODDS) & (gain >= least)), odds, gain

    if not len(keys) or not n_clean:
        return nothing
    part = F.col("digest") % FIRST_LOOK == 0
    able, _, _ = telling(_clean_counts(_held(texts.where(part), marks.where(part), keys), len(keys)))
    keys, toxic = keys[able], toxic[able]
    if not len(keys):
        return nothing
    held = stored(_held(texts, marks, keys), "features")
    clean = _clean_counts(held, len(keys))
    able, odds, gain = telling(clean)
    rank = np.full(len(keys), -1)
    rank[able[np.argsort(-gain[able], kind="stable")]] = np.arange(len(able))
    support = -3 * clean
    for feature, more in (held.where("toxic = 1").select("features")
                          .mapInArrow(_support(rank), "feature long, support double")
                          .groupBy("feature").agg(F.sum("support")).collect()):
        support[feature] += more
    best = able[support[able] >= least]
    if not len(best):
        return nothing
    weights = np.zeros(len(keys))
    weights[best] = np.log(odds[best])
    points = (held.mapInArrow(_evidence_of(weights), "toxic int, x double")
              .groupBy("toxic", "x").count().toPandas())
    return ToxicityModel(letters, keys[best], weights[best], _curve(
        *(points[c].to_numpy(float) for c in ("x", "toxic", "count"))))


def _scored(model):
    """Task: the score of each text."""
    def run(batches):
        cache: dict = {}
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_bytes.blocks(batch.column(1)):
                scores.append(model.value.scores(model.value.evidence(data, offsets, cache)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores))], ["id", "score"])
    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Null and empty texts hold no evidence and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column)).mapInArrow(
        _scored(shared), "id long, score double").select(
        F.col("id").alias(id_column), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; a third of the labels is held out to judge the scores."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs, labels.where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
