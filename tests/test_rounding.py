from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastra.functions.rounding import ratio_round2


def _expected(n, d):
    if n is None or d is None or d == 0:
        return None
    q = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


def test_half_up_and_sign(spark):
    rows = [(1, 8), (-1, 8), (3, -8), (5, 200), (1, 3), (2, 3), (0, 5), (5, 0),
            (None, 2), (7, None)]
    df = spark.createDataFrame(rows, "n long, d long").select(
        "n", "d", ratio_round2("n", "d").alias("r"))
    for row in df.collect():
        assert row["r"] == _expected(row["n"], row["d"]), row


def test_decimal_inputs_are_exact(spark):
    # 0.125 is exactly half-way; a double round of 0.12499999 would go down.
    df = spark.createDataFrame([(Decimal("1.25"), Decimal("10.00"))],
                               "n decimal(14,2), d decimal(10,2)")
    assert df.select(ratio_round2("n", "d")).first()[0] == 0.13


def test_never_negative_zero(spark):
    df = spark.createDataFrame([(-1, 1000)], "n long, d long")
    value = df.select(ratio_round2("n", "d")).first()[0]
    assert value == 0.0 and str(value) == "0.0"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=20))
def test_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", ratio_round2(F.col("n"), F.col("d")).alias("r"))
    for row in df.collect():
        assert row["r"] == _expected(row["n"], row["d"])
