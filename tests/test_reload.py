import datetime as dt

import pytest

from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import normalise as N
from cadastra.operators import quality as Q
from cadastra.plans import reload
from cadastra.plans import validation as V
from cadastra.plans.reload import append_extract, load_delivery
from cadastra.plans.validation import ValidationError
from cadastra.sources import raw as R
from cadastra.sources import snapshots
from cadastra.sources.tables import Model
from model_rows import clean_model, frames
from plan_text import plan_text


def _loaded(spark, scratch):
    base = f"{scratch}/loaded"
    for table, frame in clean_model(spark).frames().items():
        frame.write.parquet(f"{base}/{table}.parquet")
    return base


def test_appended_sales_get_ids_past_the_loaded_ones(spark, scratch):
    base = _loaded(spark, scratch)
    report = {r["table_name"]: tuple(r)[1:] for r in
              append_extract(spark, base, clean_model(spark)).collect()}
    assert report["vente"] == (2, 2, 4, "OK")
    assert report["commune"] == (2, 0, 2, "OK")
    sales = Model(spark, base)["vente"].select("id_vente", "id_bien").collect()
    assert sorted(map(tuple, sales)) == [(1, 1), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize("id_vente, id_bien, rule", [
    (0, 1, "key_already_loaded"), (1, 7, "orphan_values"), (None, 1, "empty_key")])
def test_a_bad_extract_leaves_the_loaded_model_alone(spark, scratch, id_vente, id_bien, rule):
    base = _loaded(spark, scratch)
    extract = frames(
        spark, bien=[(1, "75056", 3, None, "RUE", "A", "75001", None, None, 2, 2)],
        vente=[(id_vente, id_bien, 1, dt.date(2020, 1, 2), "Vente", None, None)])
    with pytest.raises(ValidationError, match=rule):
        append_extract(spark, base, extract)
    assert Model(spark, base)["vente"].count() == 2


def test_null_keys_are_counted_without_shuffling_keys(spark):
    plan = plan_text(Q.check_null_keys(clean_model(spark)))
    assert "hashpartitioning" not in plan


def test_database_suite_names_the_damage(spark):
    model = clean_model(spark)
    tables = {t: model[t] for t in contract.TABLES}
    tables["vente"] = tables["vente"].unionByName(tables["vente"].where("id_vente = 1"))
    expected = {t: f.count() for t, f in tables.items()}
    failed = {(r["check_name"], r["table_name"]) for r in V.database_validation_suite(
        Model.from_frames(spark, tables), expected).collect() if r["status"] == "FAIL"}
    assert failed == {("surplus_rows", "vente"), ("primary_keys", None)}


def _delivery(spark, first, last):
    """Made-up sale lines of two invented communes, one of them unknown."""
    rows = [(i, "75" if i % 3 else "99", "056", str(i % 4), None, "RUE", f"{i},00") for i in range(first, last)]
    lines = spark.createDataFrame(
        rows, "source_row long, code_departement string, code_commune string, code_type_local string, "
              "type_local string, type_de_voie string, valeur_fonciere string")
    for column in set(R.REQUIRED["dvf"]) - set(lines.columns):
        lines = lines.withColumn(column, F.lit("2020-02-03" if column == "date_mutation" else "1"))
    return lines.withColumn("nom_acquereur", F.lit("INVENTED"))


def test_deliveries_continue_each_other_and_load_once(spark, scratch):
    base = _loaded(spark, scratch)
    first = {r["table_name"]: tuple(r)[1:] for r in load_delivery(spark, base, _delivery(spark, 1, 10)).collect()}
    assert first["vente"] == first["bien"] == (2, 6, 8, "OK") and first["type_local"] == (2, 2, 4, "OK")
    load_delivery(spark, base, _delivery(spark, 10, 13))
    again = load_delivery(spark, base, _delivery(spark, 1, 10).repartition(3)).collect()
    assert all(r["rows_appended"] == 0 and r["status"] == "OK" for r in again)
    loaded = Model(spark, base)
    assert sorted(r["id_vente"] for r in loaded["vente"].collect()) == list(range(1, 11))
    assert [str(r["valeur_fonciere"]) for r in loaded["vente"].orderBy("id_vente").collect()][2:] == [
        f"{i}.00" for i in range(1, 13) if i % 3]
    assert not any("acqu" in c for t in contract.TABLES for c in loaded[t].columns)
    steps = snapshots.row_counts(spark, base).where("table_name = 'vente'").collect()
    assert [(r["rows_before"], r["rows_after"]) for r in steps] == [(0, 2), (2, 8), (8, 10)]


def test_a_delivery_is_read_once(spark, scratch):
    base, lines = _loaded(spark, scratch), _delivery(spark, 1, 10)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    load_delivery(spark, base, lines.coalesce(1).mapInArrow(counted, lines.schema))
    assert read.value == lines.count()


def test_a_stopped_delivery_shows_in_no_table(spark, scratch, monkeypatch):
    base = _loaded(spark, scratch)
    lines = _delivery(spark, 1, 10)
    whole = N.fact_sale
    monkeypatch.setattr(N, "fact_sale", lambda x: whole(x).withColumn(
        "nombre_lots", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped for the test")).cast("long"))))
    monkeypatch.setattr(reload, "check_append", lambda loaded, *_: loaded["vente"].where("false"))
    with pytest.raises(Exception, match="stopped for the test"):
        load_delivery(spark, base, lines)
    monkeypatch.undo()
    assert {t: Model(spark, base)[t].count() for t in contract.FACTS} == {"bien": 2, "vente": 2}
    load_delivery(spark, base, lines)
    assert {t: Model(spark, base)[t].count() for t in contract.FACTS} == {"bien": 8, "vente": 8}


def test_an_extract_sent_again_adds_nothing(spark, scratch):
    base = _loaded(spark, scratch)
    for appended in (2, 0):
        report = append_extract(spark, base, clean_model(spark)).collect()
        assert {r["table_name"]: r["rows_appended"] for r in report}["vente"] == appended
    assert Model(spark, base)["vente"].count() == 4
