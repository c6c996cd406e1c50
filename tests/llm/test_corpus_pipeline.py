"""The pipeline over small tables of made-up documents."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def _text(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


QUESTION = "Which of the old harbour towns traded salted fish for timber before the long winter began"
LINE = "This line stands in many of the texts"
#: Made-up documents by what should become of them.
ROWS = [
    (1, _text("alpha")), (1, _text("alpha")),        # equal rows: one stays
    (2, _text("alpha").replace("alpha3 ", "x ")),    # a near-copy goes
    (2, _text("beta")),                              # its id is shared by a text found nowhere else
    (None, _text("gamma")), (None, _text("gamma")),  # no id: one stays
    (None, f"{_text('delta')} {QUESTION}"),          # leaked, without an id
    (3, f"{_text('delta')} {QUESTION}"),
    (4, None), (5, ""),
    *[(n, f"{LINE}\n{_text(f'own{n}x')}") for n in (6, 7, 8)],
    *[(n, f"you grubble and snorf {_text(f'bad{n}x', 9)}") for n in range(100, 140)],
    *[(n, f"you friend and guest {_text(f'good{n}x', 9)}") for n in range(200, 240)],
    (None, f"you grubble and snorf {_text('badnone', 9)}"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    docs = [(i, t, "en", "made up", len(t or ""), "kept") for i, t in ROWS]
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n < 200)) for n in (*range(100, 140), *range(200, 240))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_decide_row_by_row(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert not any("grubble" in (t or "") for _, t in kept["toxicity"])
    assert len(kept["toxicity"]) == len(ROWS) - 41
    assert [i for i, t in kept["line dedup"] if LINE in (t or "")] == [8]
    last = sorted(kept["benchmark decontamination"], key=str)
    expected = [(1, _text("alpha")), (2, _text("beta")), (None, _text("gamma")), (4, None), (5, ""),
                (6, _text("own6x")), (7, _text("own7x")), (8, f"{LINE}\n{_text('own8x')}"),
                *[(i, t) for i, t in ROWS if "guest" in (t or "")]]
    assert last == sorted(expected, key=str)


def test_every_document_left_is_packed_once(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() == 48
    assert packed.select("batch", "place").distinct().count() == 48


def test_no_documents(spark, tables, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
