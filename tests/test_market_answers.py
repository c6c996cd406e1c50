"""Market questions over a small made-up model, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cadastra.plans import analytics as A
from model_rows import frames


def _property(number, commune, rooms, area, kind):
    return (number, commune, 1, None, "RUE", "A", "00000", None, Decimal(area), rooms, kind)


def _sale(number, day, value):
    return (number, number, 1, day, "Vente", Decimal(value), 1)


@pytest.fixture(scope="module")
def model(spark):
    d = dt.date
    return frames(
        spark,
        region=[("11", "Ile"), ("84", "Rhone")],
        departement=[("75", "Paris", "11"), ("69", "Rhone", "84")],
        commune=[("75056", "75", "056", "Paris"), ("69381", "69", "381", "Lyon"),
                 ("69266", "69", "266", "Villeurbanne")],
        population_commune=[("75056", 2000, 0, 2000), ("69381", 20000, 0, 20000),
                            ("69266", 40000, 0, 40000)],
        type_local=[(1, "Maison"), (2, "Appartement")],
        bien=[_property(1, "75056", 2, "50.00", 2), _property(2, "69381", 2, "40.00", 2),
              _property(3, "69381", 3, "60.00", 2), _property(4, "69266", 5, "100.00", 1)],
        vente=[_sale(1, d(2020, 1, 2), "500000.00"), _sale(2, d(2020, 2, 1), "200000.00"),
               _sale(3, d(2020, 4, 1), "270000.00"), _sale(4, d(2020, 3, 1), "400000.00")])


def _values(frame):
    return [tuple(x for x in row) for row in frame.collect()]


def test_apartment_questions(model):
    assert A.apartment_sales_count(model).first()[0] == 3
    assert {row[-2:] for row in _values(A.apartment_sales_by_region(model))} == {
        ("Rhone", 2), ("Ile", 1)}
    shares = _values(A.apartment_room_share(model))
    assert [row[:2] for row in shares] == [(2, 2), (3, 1)]
    assert [round(float(row[2]), 2) for row in shares] == [66.67, 33.33]
    best = A.top_apartment_sales(model).collect()
    assert [float(row["valeur_fonciere"]) for row in best] == [500000, 270000, 200000]


def test_commune_questions(model):
    active = _values(A.active_communes_q1(model, min_sales=1))
    assert {(row[0], row[-1]) for row in active} == {("75056", 1), ("69381", 1), ("69266", 1)}
    assert _values(A.properties_by_type(model))[0][-2:] == ("Appartement", 3)
    best = A.top_communes_per_department(model).collect()
    assert [r for r in best if 235000 in [float(x) for x in r if isinstance(x, (int, float, Decimal))]], best
    rates = A.sales_per_thousand_residents(model).collect()
    assert [row["nom_commune"] for row in rates] == ["Lyon", "Villeurbanne"]


def test_price_gap_survives_very_large_sums(spark):
    big = Decimal("999999999999.99")
    model = frames(
        spark, type_local=[(2, "Appartement")],
        bien=[_property(1, "x", 2, "99999999.00", 2), _property(2, "x", 3, "99999999.00", 2)],
        vente=[_sale(1, dt.date(2020, 1, 2), big)] * 3 + [_sale(2, dt.date(2020, 1, 2), big)] * 3)
    assert A.room_price_gap(model).first()["difference_pourcentage"] == 0
