"""Text operators against brute-force versions, on small made-up rows."""

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from cadastra.llm import (decontamination, license_scan, line_dedup, ngram_join,
                          packing, repeated_bytes, text_bytes)
from cadastra.llm.components import settled
from cadastra.session import settings
from plan_text import plan_text
from pyspark.sql import functions as F

LONG = " ".join(f"word{i}" for i in range(60))
#: Made-up texts: nulls, blanks, copies, edited copies, repeated lines, a periodic text.
TEXTS = [
    None, "", " \n\t ", "one two", "One  TWO", LONG, LONG, LONG.replace("word7 ", "changed "),
    LONG + " and more", "A line that many texts share\n" + LONG[:150],
    "  a line that many texts share \nown line number one of this text",
    "A line that many texts share\nanother ending é ü", "ab " * 150, "x" * 400,
    "Licensed under CC BY-NC 4.0. All rights reserved. " + LONG[100:260], "é" * 130 + "z" * 30,
    "\n".join([ascii_letters + digits + "+-*/=%"] * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a column whose name clashes with those the operators add."""
    rows = [(i, text, "mine") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_shingle_classes(docs, none, words, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = ({tuple(own[j:j + words]) for j in range(len(own) - words + 1)}
                   or ({tuple(own)} if own else set()))
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
    found = ngram_join.shingle_classes(docs, words=words, percent=percent)
    assert {tuple(r) for r in found.collect()} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert ngram_join.shingle_classes(none).isEmpty()


def test_copies_in_a_task_are_moved_once():
    texts = pa.RecordBatch.from_pydict({"text": [LONG, None, LONG + " and more", LONG.upper(), LONG]})
    once = pa.RecordBatch.from_pydict({"text": [LONG, LONG + " and more"]})
    for task in (ngram_join._named(3), ngram_join._indexed(3, 90)):
        found = pa.Table.from_batches(task(iter([texts, texts])))
        assert found.equals(pa.Table.from_batches(task(iter([once]))).combine_chunks())


def test_shingle_classes_deal_texts_out_once(spark, docs):
    sets = docs.select("text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, listed = ngram_join._candidates(sets, 3, 90)
        plan = plan_text(listed, "simple")
    assert plan.count("Exchange hashpartitioning(node") == 2  # texts, and the sets to keep
    assert listed.count() == listed.select("node").distinct().count() > 1


def test_keys_that_the_same_sets_share_become_one(spark):
    pair = spark.createDataFrame([(LONG,), (LONG + " and more",), ("one two",)], "text string")
    [groups] = ngram_join._groups(pair, 3, 90)
    assert groups.count() == groups.select("node").distinct().count() == 2


def test_tables_stored_by_a_key_are_joined_where_they_lie(spark, scratch):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        [sets] = settled(lambda: (spark.range(100).withColumnRenamed("id", "node"),), keys=["node"])
        joined = spark.range(50, 150).join(sets, F.col("id") == F.col("node"))
        assert joined.count() == 50
        assert plan_text(joined, "simple").count("Exchange hashpartitioning") == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("settled")]


def test_repeated_bytes(docs, none):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, out in zip(data, gone) if not out)
        expected[i] = (len(data), len(data) - len(kept), len(re.findall(b"\1+", bytes(gone))), kept)
    found = repeated_bytes.without_repeats(docs).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == expected
    assert repeated_bytes.without_repeats(none).isEmpty()


def _kept_lines(texts, least):
    holders = defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\v\f\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    return {i: "\n".join(x for x in (text or "").split("\n")
                         if len(holders[key(x)]) < least or i == max(holders[key(x)]))
            for i, text in texts.items()}


def test_lines_are_dropped_and_come_back_when_documents_leave(spark, docs, tmp_path):
    index = line_dedup.LineIndex(spark, str(tmp_path / "index"))
    index.add(docs.where("doc_id < 10"))
    index.add(docs.where("doc_id >= 10"))

    def kept():
        rows = line_dedup.without_repeated_lines(docs, index).select("doc.doc_id", "lines.text")
        return {r[0]: r[1] or "" for r in rows.collect()}

    assert kept() == _kept_lines(dict(enumerate(TEXTS)), 3)
    index.remove(docs.where("doc_id = 11"))
    left = _kept_lines({i: x for i, x in enumerate(TEXTS) if i != 11}, 3)
    assert {i: x for i, x in kept().items() if i != 11} == left


def test_license_notices(docs, none):
    found = {r["doc_id"]: r for r in license_scan.license_notices(docs).collect()}
    row = found[14]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (2, 2, 7)
    assert row["base_labels"] == "cc-by,reserved" and "cc-by-nc" in row["labels"]
    assert all(found[i]["n_base"] == 0 and found[i]["labels"] == "" for i in found if i != 14)
    assert found[0]["n_words"] == 0 and len(found) == len(TEXTS)
    assert license_scan.license_notices(none).isEmpty()


def test_leaks_with_other_numbers_and_names(spark, none):
    item = "Every day Mary sells 12 apples for 3 euros and keeps 12 more at home for her family"
    asked = item.replace("12", "40").replace("Mary", "Peter")
    mixed = item.replace("12", "40", 1).replace("3", "12")
    rows = [(1, "Intro text. " + item), (2, asked + " and then some"), (3, LONG), (4, None), (5, mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")],
                                      "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaks(docs, benchmark).collect()}
    assert found.keys() == {1, 2} and {r["item_id"] for r in found.values()} == {7}
    assert not found[1]["changed"] and found[2]["changed"]
    assert decontamination.leaks(none, benchmark).isEmpty()


def test_leaks_in_capitals_and_in_several_versions(spark):
    # Made-up question, in other letter case and with several sets of numbers.
    item = "Every day Zoé Élan sells 12 of 30 apples to Peter Brown and keeps 12 of 30 at home"
    versions = [item.replace("12", str(n)).replace("30", str(m))
                for n, m in ((41, 77), (58, 63), (19, 92), (86, 25), (25, 86))]
    short = "our farmer packs {} boxes with {} ripe pears before the market opens again"
    several = ". ".join(short.format(n, 99 - n) for n in range(21, 33))
    rows = [(1, item.upper()), (2, item.lower()), (3, ". ".join(versions)), (4, LONG), (5, several)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, short.format(12, 30))],
                                      "item_id long, text string")
    found = {r["doc_id"]: r["changed"] for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {1: False, 2: False, 3: True, 5: True}


def test_windows_that_cannot_match_get_no_slots():
    texts = pa.array([f"Then Mary {i} sold {i} apples to Peter for {i} euros" for i in range(20_000)])
    [(_, _, data, offsets)] = text_bytes.blocks(texts)
    none = np.zeros(1 << decontamination.SIEVE_BITS, bool)
    every, found, peaks = decontamination.template_windows(data, offsets), [], []
    for sieve in (~none, none):
        tracemalloc.start()
        found.append(decontamination.template_windows(data, offsets, sieve))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(every, found[0], strict=True))
    assert len(found[1][-1]) == 0 and peaks[1] < 0.8 * peaks[0]


def test_packing_finds_the_best_bounds_and_keeps_the_budget(docs, none):
    from itertools import combinations
    import numpy as np
    lengths, counts = np.array([1, 2, 5, 6, 9, 20]), np.array([5, 1, 4, 2, 3, 1])
    waste = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(waste((*x, 20)) for x in combinations(lengths[:-1].tolist(), 2))
    assert waste(packing.bucket_bounds(lengths, counts, 3)) == best
    rows = packing.packed_batches(docs, packing.word_count(F.col("text")), budget=120).collect()
    assert len(rows) == len(TEXTS)
    assert all(r["n_tokens"] <= r["padded_to"] for r in rows)
    held = Counter()
    for r in rows:
        held[r["batch"]] += r["padded_to"]
    assert all(n <= 120 or sum(r["batch"] == b for r in rows) == 1 for b, n in held.items())
    assert packing.packed_batches(none, packing.word_count(F.col("text"))).isEmpty()


def test_parity_sketches_differ_in_no_more_bits_than_sets_in_items():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        two = np.concatenate((one[size // 5:], rng.integers(0, 1 << 63, 7, dtype=np.uint64)))
        cells = ngram_join._sketch(one) ^ ngram_join._sketch(two)
        assert sum(int(c).bit_count() for c in cells.view(np.uint64)) <= len(np.setxor1d(one, two))
