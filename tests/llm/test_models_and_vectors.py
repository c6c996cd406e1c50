"""Learned scores, token counts and embeddings, on made-up rows and held-out data."""

import math
import os

import numpy as np
import pytest

from cadastra.llm import embedding_links, suffix_tree_scores, token_counts, toxicity
from cadastra.llm.cuckoo import CuckooFilter
from pyspark.sql import functions as F


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:20] + rng.normal(size=(20, 8)) * 0.3, base[:5])).tolist()
    vectors += [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_links.embedding_classes(rows).collect()}
    unit = np.array(vectors[:65]) / np.linalg.norm(vectors[:65], axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(65, dtype=bool)
    reach = np.linalg.matrix_power((linked | np.eye(65, dtype=bool)).astype(float), 64) > 0
    for i in range(len(vectors)):
        links, least = (int(linked[i].sum()), int(reach[i].argmax())) if i < 65 else (0, i)
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (
            links, least, least == i)


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 20_000)
    held = CuckooFilter.sized(len(keys))
    assert held.add(keys) and held.has(keys).all()
    held = CuckooFilter.loaded(held.dumped())
    held.remove(keys[:10_000])
    assert held.has(keys[10_000:]).all() and held.has(keys[:10_000]).mean() < 0.01


def test_token_counts_equal_the_tokenizer_and_are_reused(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", " lead and trail ", "it's\n new line  x", "é ü 12 345!",
             "end <|endoftext|> of", "same text", "same text", "tab\t next  \n\n end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = Tokenizer.from_file(path)
    expected = {i: len(known.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(texts)}
    cache = str(tmp_path / "counts")
    for _ in range(2):
        found = token_counts.token_counts(docs, path, cache).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in found} == expected
    assert spark.read.parquet(cache).count() == len({x or "" for x in texts})


def test_toxicity_on_held_out_labels(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"]]
    clean = [r["predicted"] for r in rows if not r["toxic"]]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02


def test_disguised_words_are_restored(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.1"
    model = toxicity.learn(spark.read.parquet(f"{tables}/documents.parquet"),
                           spark.read.parquet(f"{tables}/labels.parquet"))
    # Made-up disguises of insults.
    for noisy, plain in (("1d10t", "idiot"), ("stuuupid", "stupid"), ("tr@sh", "trash")):
        assert toxicity.restore(noisy, model.letters) == plain

    def evidence(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return model.evidence(data, np.array([0, len(data)]), {})[0]

    assert evidence("idi07") == evidence("idiot") == evidence("idiot!") > 0
    assert evidence("you are a m o r o n") >= evidence("moron") > 0
    assert evidence("what a good day!") == 0


def test_toxic_words_are_learned_from_all_labelled_documents(spark):
    # Made up: four toxic texts among forty thousand labelled ones share an invented insult.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 10_000 == 7, F.concat(F.lit("you grubble "), "id")).otherwise(
        F.concat(F.lit("a fine day "), "id")).alias("text"))
    model = toxicity.learn(docs, docs.select("doc_id", F.col("text").contains("grubble")
                                             .cast("int").alias("toxic")))
    asked = spark.createDataFrame([(1, "what a grubble"), (2, "what a day")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(asked, model).collect()}
    assert scores[1] > 10 * scores[2]


def test_toxicity_moves_only_telling_words_of_each_text(spark, monkeypatch):
    # Made up: every text has the same hundred words, toxic ones an invented insult too.
    common = " ".join(f"word{i}" for i in range(100))
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.lit(common), "id", F.when(F.col("id") % 10 == 7, F.lit("grubble"))).alias("text"))
    labels = docs.select("doc_id", F.col("text").contains("grubble").cast("int").alias("toxic"))
    kept = {}

    def stored(frame, label):
        kept[label] = toxicity_stored(frame, label)
        return kept[label]

    toxicity_stored = toxicity.stored
    monkeypatch.setattr(toxicity, "stored", stored)
    model = toxicity.learn(docs, labels)
    assert len(model.features) and kept["features"].count() == 2_000
    assert kept["features"].agg(F.max(F.size("features"))).first()[0] < 10


def test_texts_that_may_be_asked_for_pass_and_few_others(spark):
    texts = spark.range(40_000).select("id", F.xxhash64("id").alias("digest"))
    asked = texts.where("id % 40 = 3")
    passed = texts.where(toxicity._may_be_in(asked.select("digest"), 1_000))
    assert passed.where("id % 40 = 3").count() == 1_000
    assert passed.count() < 6_000


def test_suffix_tree_beats_word_counts_on_held_out_texts(spark, test_data_dir):
    docs = spark.read.parquet(f"{test_data_dir}/sf0.1/documents.parquet")
    held_out = F.col("doc_id") % 7 == 2
    scores = suffix_tree_scores.text_scores(docs, ~held_out).where(held_out)
    total = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[1] < total[0] < 0


@pytest.mark.parametrize("texts", [[None, "", "Some words"], []])
def test_suffix_tree_scores_odd_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_tree_scores.text_scores(docs, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 3][:len(texts)]
    assert all(r["score"] < 0 for r in rows)


def test_suffix_tree_keeps_well_attested_contexts_in_a_large_corpus(spark):
    # Made-up texts: a rare language of one sentence beside a hundred thousand times its length.
    rare = [(i, "qaj xuv zyk wof") for i in range(16)]
    many = [(i, " ".join(["some common words in other texts"] * 3000)) for i in range(16, 64)]
    docs = spark.createDataFrame(rare + many, "doc_id long, text string")
    scores = suffix_tree_scores.text_scores(docs, F.col("doc_id") > 0)
    assert scores.where("doc_id = 0").first()["score"] > -3
