import datetime as dt
from decimal import Decimal

import pytest

from cadastra import contract
from cadastra.operators import quality as Q
from cadastra.plans import validation as V
from cadastra.sources.tables import Model
from model_rows import clean_model, frames


def _by_table(df, column):
    return {r["table_name"]: r[column] for r in df.collect()}


def _keys_model(spark):
    # Keys a, a, a, a, b, null, null on the commune table.
    rows = [(k, "01", "001", "x") for k in ["a", "a", "a", "a", "b", None, None]]
    return frames(spark, commune=rows)


def test_three_duplicate_measures_differ(spark):
    model = _keys_model(spark)
    assert _by_table(Q.check_null_keys(model), "null_keys")["commune"] == 2
    assert _by_table(Q.check_duplicate_key_values(model), "duplicate_keys")["commune"] == 2
    surplus = Q.check_surplus_key_rows(model).collect()
    row = [r for r in surplus if r["table_name"] == "commune"][0]
    assert (row["valeurs_nulles"], row["lignes_dupliquees"]) == (2, 3)
    assert _by_table(Q.check_duplicated_key_rows(model), "duplicated_rows")["commune"] == 6


def test_trimmed_keys_and_blanks(spark):
    rows = [(k, "01", "001", "x") for k in ["a", " a", "b ", "b", "  ", None]]
    model = frames(spark, commune=rows)
    stats = Q.key_stats(model, "commune").first()
    assert stats["empty_keys"] == 2          # blank and null
    assert stats["null_keys"] == 1
    assert stats["duplicate_keys"] == 0      # exact values all differ
    assert stats["duplicated_rows"] == 6     # a/ a, b /b, blank/null share text


def test_empty_tables_give_zero_and_ok(spark):
    model = frames(spark)
    for row in Q.check_null_keys(model).collect():
        assert row["null_keys"] == 0 and row["statut"] == "OK"
    counts = Q.check_row_counts(model).collect()
    assert all(r["actual"] == 0 and r["status"] == "FAIL" for r in counts)


def test_orphans_default_strict_and_values(spark):
    # Child 1, 9, 9, null against parent 1 on the mandatory vente -> bien and
    # the optional bien -> type_local relations.
    bien = [(1, "x", None, None, None, None, None, None, None, None, code)
            for code in (1, 9, 9, None)]
    vente = [(i, b, None, dt.date(2020, 1, 2), "Vente", None, None)
             for i, b in enumerate([1, 9, 9, None], start=1)]
    model = frames(spark, type_local=[(1, "Maison")], bien=bien[:1] + [
        (None, "x", None, None, None, None, None, None, None, None, c)
        for c in (9, 9, None)], vente=vente)
    rows = {r["check_name"]: r["orphan_rows"] for r in Q.check_orphan_rows(model).collect()}
    values = {r["check_name"]: r["orphan_values"] for r in Q.check_orphan_values(model).collect()}
    optional = "bien.code_type_local -> type_local.code_type_local"
    mandatory = "vente.id_bien -> bien.id_bien"
    assert rows[optional] == 2 and values[optional] == 1
    assert rows[mandatory] == 3 and values[mandatory] == 1
    strict = {r["check_name"]: r["orphan_rows"]
              for r in Q.check_orphan_rows(model, strict=True).collect()}
    assert strict[optional] == 3


def test_orphan_values_never_exceed_rows(spark, odd):
    from cadastra.sources.tables import Model
    for row in Q.orphan_checks_combined(Model(spark, odd)).collect():
        assert row["orphan_values"] <= row["orphan_rows"]


def test_clean_model_passes_everything(spark):
    model = clean_model(spark)
    report = V.model_validation_report(
        model, expected={t: 2 for t in contract.TABLES}).collect()
    failed = [tuple(r) for r in report if r["status"] != "OK"]
    assert failed == []
    assert report[-1]["check_name"] == "overall" and report[-1]["measure"] == 0
    assert V.validate_gate(model).count() == 0
    assert all(r["holds"] for r in Q.check_model_contract(model).collect())
    assert Q.check_type_domain(model).first()["statut"] == "OK"
    assert Q.check_date_range(model).first()["statut"] == "OK"


def test_damaged_model_fails_where_expected(spark):
    model = clean_model(spark)
    frames_ = model.frames()
    bad_bien = frames_["bien"].unionByName(frames_["bien"].limit(1))
    damaged = type(model).from_frames(spark, {**frames_, "bien": bad_bien})
    gate = [tuple(r) for r in V.validate_gate(damaged).collect()]
    assert gate == [("repeated_key", "bien", "id_bien", 1)]
    held = {(r["table_name"], r["constraint_type"]): r["holds"]
            for r in Q.check_model_contract(damaged).collect()}
    assert held[("bien", "PRIMARY KEY")] is False


def test_date_range_text_and_bounds(spark):
    d = dt.date
    model = frames(spark, vente=[
        (1, 1, 1, d(2019, 12, 31), "Vente", None, 0),
        (2, 1, 1, d(2020, 6, 30), "Vente", None, 0),
        (3, 1, 1, None, "Vente", None, 0)])
    row = Q.check_date_range_result(model).first()
    assert row["periode"] == "31/12/2019 au 30/06/2020"
    assert row["dates_invalides"] == 1 and row["statut"] == "FAIL"


def test_type_domain_counts(spark):
    bien = [(i, "x", None, None, None, None, None, None, None, None, c)
            for i, c in enumerate([1, 1, 2, 3, None])]
    model = frames(spark, bien=bien, type_local=[(1, "Maison"), (2, "Appartement")])
    row = Q.check_type_domain(model).first()
    assert tuple(row) == (3, 2, 1, 2, "FAIL")
    labels = frames(spark, bien=bien[:3], type_local=[(1, "maison"), (2, "Appartement")])
    assert Q.check_type_domain(labels).first()["statut"] == "FAIL"


def test_column_rules(spark):
    model = frames(spark, bien=[
        (1, "7505600", -1, None, "R" * 31, None, "123456", None, Decimal("1.00"), -2, 1)])
    rules = {(r["column_name"], r["rule"]): r["violations"]
             for r in Q.check_column_rules(model).collect() if r["table_name"] == "bien"}
    assert rules[("id_commune", "max_length")] == 1
    assert rules[("type_voie", "max_length")] == 1
    assert rules[("code_postal", "max_length")] == 1
    assert rules[("numero_voie", "non_negative")] == 1
    assert rules[("nombre_pieces_principales", "non_negative")] == 1
    assert rules[("voie", "max_length")] == 0
    assert rules[("id_bien", "not_null")] == 0


def test_sensitive_columns_match_any_case(spark):
    model = clean_model(spark)
    extra = spark.createDataFrame([(1, "x", "y")],
                                  "source_row long, Nom_Acquereur string, BuyerName string")
    rows = [tuple(r) for r in Q.check_sensitive_columns(model, {"raw": extra}).collect()]
    assert rows == [("raw", "BuyerName"), ("raw", "Nom_Acquereur")]


def test_approx_distinct_within_two_percent(spark, sf001):
    from cadastra.sources.tables import Model
    model = Model(spark, sf001)
    approx = {r["table_name"]: r for r in Q.approx_distinct_keys(model).collect()}
    for table in contract.TABLES:
        key = contract.PRIMARY_KEYS[table]
        exact = model[table].where(f"{key} IS NOT NULL").select(key).distinct().count()
        assert abs(approx[table]["distinct_keys"] - exact) <= 0.02 * exact
        assert approx[table]["rows"] == model[table].count()


def test_key_held_by_a_third_of_the_rows(spark):
    hot = [(1, "x", None, None, None, None, None, None, None, None, 1)] * 300
    rest = [(i, "x", None, None, None, None, None, None, None, None, 1)
            for i in range(2, 602)]
    model = frames(spark, bien=hot + rest)
    row = Q.key_stats(model, "bien").first()
    assert (row["rows"], row["duplicate_keys"], row["surplus_rows"],
            row["duplicated_rows"]) == (900, 1, 299, 300)
    approx = {r["table_name"]: r["distinct_keys"]
              for r in Q.approx_distinct_keys(model).collect()}
    assert approx["bien"] == 601.0


def test_gate_stops_a_repeated_key(spark):
    model = clean_model(spark)
    tables = model.frames()
    tables["bien"] = tables["bien"].unionByName(tables["bien"])
    with pytest.raises(V.ValidationError):
        V.enforce_gate(Model.from_frames(spark, tables))
