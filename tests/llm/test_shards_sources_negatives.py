"""Shards, source comparison and hard negatives against plain versions, on made-up rows."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadastra.llm import hard_negatives, sharding, source_divergence
from pyspark.sql import functions as F


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 64, 1000, 65_537])
def test_permutation_reaches_every_place_and_runs_backwards(rows):
    permutation = sharding.Permutation(rows, seed=4)
    places = permutation.places(np.arange(rows))
    assert (np.sort(places) == np.arange(rows)).all()
    assert (permutation.numbers(places) == np.arange(rows)).all()
    if rows > 100:
        assert (places != sharding.Permutation(rows, seed=5).places(np.arange(rows))).mean() > 0.9
        assert abs(np.corrcoef(np.arange(rows), places)[0, 1]) < 0.1


def test_shards_hold_every_row_once_in_slot_order(spark, tmp_path):
    rows = [(None, None, 7), (None, None, 7), (1, "same", 1), (1, "same", 1), (2, "", None)]
    rows += [(i, f"text é {i}" * (i % 9), i) for i in range(3, 500)]
    table = str(tmp_path / "docs")
    # The table has columns of its own named like those of the result.
    spark.createDataFrame(rows, "doc_id long, text string, shard int").withColumn(
        "slot", F.lit("x")).repartition(5).write.parquet(table)
    found = sharding.write_shards(spark, table, str(tmp_path / "one"), 7)
    written = found.collect()
    assert Counter((r["doc"]["doc_id"], r["doc"]["text"], r["doc"]["shard"]) for r in written) == Counter(rows)
    slots = defaultdict(list)
    for r in written:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(7))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for file in (tmp_path / "one" / "shard=3").glob("*.parquet"):
        own = [r["slot"] for r in spark.read.parquet(str(file)).collect()]
        assert own == sorted(own)
    again = sharding.write_shards(spark, table, str(tmp_path / "two"), 7)
    assert again.exceptAll(found).count() == 0


def test_an_empty_table_has_empty_shards(spark, tmp_path):
    table = str(tmp_path / "docs")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(table)
    assert sharding.write_shards(spark, table, str(tmp_path / "out")).collect() == []


def test_document_shards_of_the_tables(spark, odd):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = sharding.document_shards(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == set(docs)
    for r in rows:
        text = docs[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "rows")


def plain_negatives(rows, is_anchor):
    """The same by sorting all scores of each anchor."""
    whole = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = ([math.floor(256 * x) for x in vector], label)
    out = set()
    for a, (vector, label) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind)
                        for i, (other, kind) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s]
            out |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near[:10], 1)}
    return out


def test_hard_negatives_equal_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) / 3
    vectors[100:180] = vectors[3]
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, rng.integers(0, 3, 400)))]
    rows += [(400, None, 1), (401, [math.nan] * 12, 1), (402, [None] * 12, 1), (403, [1.0] * 12, None),
             (404, [], 1), (405, [0.5, 2.0], 2), (406, [-900.0] * 12, 0), (None, [1.0] * 12, 1),
             (410, [math.inf] + [0.0] * 11, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    frame = frame.withColumn("id", F.lit("x")).withColumn("score", F.lit(1)).repartition(4)
    found = hard_negatives.hard_negatives(frame, F.expr("vec_id % 10 = 0"))
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_no_anchors_or_vectors_give_no_negatives(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, [1.0], 1), (2, [1.0], 2)]):
        frame = spark.createDataFrame(rows, schema)
        assert hard_negatives.hard_negatives(frame, F.expr("vec_id = 0")).collect() == []


def test_scores_are_exact_for_large_components():
    rng = np.random.default_rng(5)
    for size in (1, 200, 2**20, 2**27):
        a, b = rng.integers(-size, size, (9, 16)), rng.integers(-size, size, (20, 16))
        got = hard_negatives.scores(hard_negatives.packed_planes(b), hard_negatives.subset_sums(a))
        assert (got == b @ a.T).all()


def plain_divergence(rows, least, top):
    """The same with counters in memory."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda x: x[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in {x[0] for x in counts}:
        kept = [w for w, n in docs[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][w] - p[t][w]) for w in kept), t.encode(), t) for t in own if t != s]
            terms = [(q[w] - p[s][w], w.encode(), w) for w in kept if own[s][w] and p[s][w] > q[w]]
            out |= {(lang, s, "pair", x[2], -x[0], i) for i, x in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", x[2], -x[0], i) for i, x in enumerate(sorted(terms)[:top], 1)}
    return out


def test_source_divergence_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 100)
    rng = np.random.default_rng(8)
    words = ["a", "b", "Été", "ÉTÉ", "abcdefgh", "abcdefghi", "abcdefghij", "漢字", "x" * 64, "x" * 65,
             "x" * 70 + "y", "x" * 70 + "z", "Word", "word", "WORD"] + [f"w{'q' * i}" for i in range(30)]
    rows = [(" 1,".join(rng.choice(words, rng.integers(0, 40))), str(rng.choice(["en", "fr"])),
             f"s{rng.integers(0, 5)}") for _ in range(300)]
    rows += [(None, None, None), ("", "en", "silent"), ("b 12 c", "de", "one"), ("a", None, "s1")] + rows[:3]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn(
        "term", F.lit("clash")).withColumn("n", F.lit(1)).repartition(5)
    got = [tuple(r) for r in source_divergence.source_divergence(docs, 20, 6).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 20, 6)


def test_very_long_words_are_counted(spark):
    long = "é" * 1_000_000
    docs = spark.createDataFrame([(f"{long} {long} b", "en", "s"), (long + "x", "en", "s")],
                                 "text string, lang string, source string")
    counts = {(len(r["term"]), r["n_docs"], r["n"]) for r in source_divergence.term_counts(docs).collect()}
    assert counts == {(1_000_000, 1, 2), (1, 1, 1), (1_000_001, 1, 1)}


def test_no_documents_have_no_sources(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).collect() == []
