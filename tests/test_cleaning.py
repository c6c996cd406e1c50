import datetime as dt
from decimal import Decimal

import pytest

from cadastra import session
from cadastra.functions import cleaning as C
from plan_text import plan_text


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text(spark):
    values = [" a ", "NaN", "None", "nat", "NAT", "12.0", "12.00", "-1.0", "",
              "\t x y  ", None, "007.0", "1.0.0"]
    got = _one(spark, C.clean_text("v"), values)
    assert got == ["a", None, None, None, None, "12", "12.00", "-1.0", None,
                   "x y", None, "007", "1.0.0"]


def test_clean_text_is_idempotent(spark):
    values = [" 12.0.0 ", "5.0", " nan ", "abc", "1.00"]
    once = _one(spark, C.clean_text("v"), values)
    twice = _one(spark, C.clean_text(C.clean_text("v")), values)
    assert once == twice


def test_clean_code_pads_without_truncating(spark):
    values = ["6", "6.0", " 6 ", "2A", "971", "123456", "", None, "7b"]
    assert _one(spark, C.clean_code("v", 2), values) == [
        "06", "06", "06", "2A", "971", "123456", None, None, "7b"]
    assert _one(spark, C.clean_code("v", 5), ["1053", "1053.0", "nan"]) == [
        "01053", "01053", None]


def test_clean_integer(spark):
    values = ["1 234", "3,9", "-3,9", "1e3", "abc", "000001", "inf",
              "99999999999999999999", "12.0", None, " 7 ", "1.5e1"]
    assert _one(spark, C.clean_integer("v"), values) == [
        1234, 3, -3, 1000, None, 1, None, None, 12, None, 7, 15]


def test_clean_decimal(spark):
    values = ["1 234,5", "12,345", "209000,00", "1.234,56", "209 000,00",
              "99.0", "abc", "0,005", None, "123456789012345"]
    assert _one(spark, C.clean_decimal("v", 14), values) == [
        Decimal("1234.50"), Decimal("12.35"), Decimal("209000.00"), None, None,
        Decimal("99.00"), None, Decimal("0.01"), None, None]


def test_clean_date(spark):
    values = ["2020-01-02 00:00:00", "02/01/2020", "13/01/2020", "31/02/2020",
              "43832", "2020-06-08", None, "nat", "2020-02-30", "1/2/2020"]
    assert _one(spark, C.clean_date("v"), values) == [
        dt.date(2020, 1, 2), dt.date(2020, 2, 1), dt.date(2020, 1, 13), None,
        None, dt.date(2020, 6, 8), None, None, None, dt.date(2020, 1, 2)]


@pytest.mark.parametrize("dep, com, expected", [
    ("6", "88", "06088"), ("2A", "4", "2A004"), ("971", "101", "971101"),
    (None, None, ""), ("6", None, "06"), (" 69 ", "381.0", "69381")])
def test_commune_key(spark, dep, com, expected):
    df = spark.createDataFrame([(dep, com)], "a string, b string")
    assert df.select(C.commune_key("a", "b")).first()[0] == expected


def test_blank_to_null_keeps_trailing_zero(spark):
    values = ["  ", "None", " 12.0 ", "NA", "x"]
    assert _one(spark, C.blank_to_null("v"), values) == [None, None, "12.0", "NA", "x"]


def test_type_label_fallback(spark):
    df = spark.createDataFrame([(1, ""), (3, ""), (9, ""), (1, "Villa"), (4, "")],
                               "c long, l string")
    got = [r[0] for r in df.select(C.type_label("c", "l")).collect()]
    assert got == ["Maison", "Dépendance", "Non renseigné", "Villa",
                   "Local industriel et commercial ou assimilé"]


def test_no_python_udf_in_cleaning_plans(spark):
    df = spark.createDataFrame([("1 234,5", "02/01/2020")], "a string, b string")
    plan = plan_text(df.select(C.clean_decimal("a", 14), C.clean_date("b"),
                               C.clean_integer("a")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_long_amounts_keep_fifteen_digits_and_dates_need_real_times(spark):
    from cadastra.functions import cleaning as C
    cells = spark.createDataFrame(
        [("1,2349999999999999", "2020-1-2"), ("1,2349", "2020-01-02 99:99"),
         (None, "2020-01-02 23:59:00")], "amount string, day string")
    rows = cells.select(C.clean_decimal("amount", 14), C.clean_date("day")).collect()
    assert [None if r[0] is None else str(r[0]) for r in rows] == ["1.24", "1.23", None]
    assert [None if r[1] is None else str(r[1]) for r in rows] == [None, None, "2020-01-02"]


def test_cells_of_many_columns_are_trimmed_like_single_ones(spark):
    # Made-up cells with all kinds of white space at either end, inside, or alone.
    cells = [None, "", "a", "é", "nan", " NaT\t", "\x7f", "12.0", "a b"]
    cells += [f"{x}a{y}" for x in ("", *C.WHITE_SPACE) for y in ("", *C.WHITE_SPACE)]
    frame = spark.createDataFrame([(c, c) for c in cells], "cell string, many string")
    for row in C.with_clean_text(frame.withColumn("cell", C.clean_text("cell")), ["many"]).collect():
        assert row["many"] == row["cell"]


def test_staging_splits_large_methods_and_restores_settings(spark, monkeypatch):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(limit)
    write = type(spark.range(1).write).parquet

    def parquet(writer, path, *args, **more):
        seen.append((int(spark.conf.get(limit)), spark.conf.get("spark.sql.shuffle.partitions")))
        return write(writer, path, *args, **more)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", parquet)
    assert session.staged(spark.range(5), "numbers", 31).count() == 5
    assert seen == [(8000, "31")]
    assert (spark.conf.get(limit), spark.conf.get("spark.sql.shuffle.partitions")) == (before, "8")
