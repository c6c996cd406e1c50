import datetime as dt
from decimal import Decimal

import pytest

from cadastra.plans import analytics as A
from cadastra.plans import reference_sql
from model_rows import frames
from plan_text import plan_text

QUESTIONS = ["top_departments_price_m2", "region_house_price_m2", "quarter_sales_growth",
             "region_rank_large_flats", "room_price_gap", "price_m2_by_department_month"]


def _geo():
    return dict(
        region=[("11", "Ile"), ("84", "Rhone")],
        departement=[("75", "Paris", "11"), ("69", "Rhone", "84")],
        commune=[("75056", "75", "056", "Paris"), ("69381", "69", "381", "Lyon")],
        type_local=[(1, "Maison"), (2, "Appartement")])


def _bien(i, commune, area, rooms, code):
    return (i, commune, None, None, None, None, None, None,
            None if area is None else Decimal(area), rooms, code)


def _vente(i, value, day=dt.date(2020, 2, 1)):
    return (i, i, 1, day, "Vente", None if value is None else Decimal(value), 1)


def test_price_is_ratio_of_sums(spark):
    # (value, area): (100, 10), (900, 30), (500, 0), (NULL, 20) -> 25.00,
    # where a mean of ratios would give 20.00.
    cases = [("100", "10"), ("900", "30"), ("500", "0"), (None, "20")]
    model = frames(spark, **_geo(),
                   bien=[_bien(i, "75056", a, 3, 1) for i, (_, a) in enumerate(cases, 1)],
                   vente=[_vente(i, v) for i, (v, _) in enumerate(cases, 1)])
    row = A.top_departments_price_m2(model).first()
    assert (row["code_departement"], row["prix_moyen_m2"]) == ("75", 25.0)
    assert A.region_house_price_m2(model).first()[0] == 25.0


def test_thresholds_are_exact(spark):
    geo = _geo()
    bien = [_bien(1, "75056", "50", 4, 2), _bien(2, "75056", "50", 5, 2)]
    model = frames(spark, **geo, bien=bien,
                   vente=[_vente(1, "1000"), _vente(2, "2000")])
    rows = A.region_rank_large_flats(model).collect()
    assert [(r["nom_region"], r["nombre_ventes"]) for r in rows] == [("Ile", 1)]

    q1 = dt.date(2020, 3, 31)
    bien = [_bien(i, "75056", "10", 1, 1) for i in range(1, 51)]
    bien += [_bien(i, "69381", "10", 1, 1) for i in range(51, 100)]
    model = frames(spark, **geo, bien=bien,
                   vente=[_vente(i, "1", q1) for i in range(1, 100)],
                   population_commune=[("75056", 10000, 0, 10000),
                                       ("69381", 10001, 0, 10001)])
    active = A.active_communes_q1(model).collect()
    assert [(r["id_commune"], r["nombre_ventes_t1"]) for r in active] == [("75056", 50)]
    rate = A.sales_per_thousand_residents(model).collect()
    assert [(r["id_commune"], r["transactions_pour_1000_habitants"]) for r in rate] == [
        ("69381", 4.9)]


def test_room_share_counts_null_rooms(spark):
    geo = _geo()
    bien = [_bien(1, "75056", "10", None, 2), _bien(2, "75056", "10", 2, 2),
            _bien(3, "75056", "10", 2, 2)]
    model = frames(spark, **geo, bien=bien, vente=[_vente(i, "1") for i in (1, 2, 3)])
    rows = [tuple(r) for r in A.apartment_room_share(model).collect()]
    assert rows == [(None, 1, 33.33), (2, 2, 66.67)]


def test_growth_is_null_without_first_quarter(spark):
    model = frames(spark, vente=[_vente(1, "1", dt.date(2020, 5, 1))])
    assert tuple(A.quarter_sales_growth(model).first()) == (0, 1, None)


def test_room_gap_handles_missing_group(spark):
    geo = _geo()
    model = frames(spark, **geo, bien=[_bien(1, "75056", "10", 3, 2)],
                   vente=[_vente(1, "100")])
    assert tuple(A.room_price_gap(model).first()) == (None, 10.0, None)


def test_repeated_rows_multiply(spark):
    geo = _geo()
    geo["commune"] = geo["commune"] + [("75056", "75", "056", "Paris")]
    model = frames(spark, **geo, bien=[_bien(1, "75056", "10", 2, 2)],
                   vente=[_vente(1, "100"), _vente(1, "100")])
    assert A.apartment_sales_by_region(model).first()["nombre_ventes_appartements"] == 4
    assert A.apartment_sales_count(model).first()[0] == 2


def test_top_sales_order_nulls_last(spark):
    geo = _geo()
    model = frames(spark, **geo,
                   bien=[_bien(1, "75056", None, 2, 2), _bien(2, "75056", "9", 2, 2)],
                   vente=[(None, 1, 1, dt.date(2020, 1, 5), "Vente", Decimal("10"), 1),
                          (7, 2, 1, dt.date(2020, 1, 5), "Vente", Decimal("10"), 1)])
    assert [r["id_vente"] for r in A.top_apartment_sales(model).collect()] == [7, None]


def test_plans_broadcast_dimensions_and_push_filters(spark, sf001):
    from cadastra.sources.tables import Model
    plan = plan_text(A.apartment_sales_by_region(Model(spark, sf001)))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(date_mutation), GreaterThanOrEqual(date_mutation" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, odd):
    from cadastra.sources.tables import Model
    model = Model(spark, odd)
    spread = Model.from_frames(spark, {t: f.repartition(7) for t, f in model.frames().items()})
    for name in ("top_communes_per_department", "apartment_room_share"):
        fn = A.MARKET_QUESTIONS[name]
        assert [tuple(r) for r in fn(model).collect()] == [tuple(r) for r in fn(spread).collect()]


def test_repeated_dimension_rows_multiply_like_a_join(spark):
    geo = _geo()
    geo["region"] = [("11", "Ile"), ("11", "Ile"), ("11", "Autre"), ("84", "Rhone")]
    geo["departement"] = geo["departement"] + [("75", "Paris bis", "11")]
    model = frames(spark, **geo, bien=[_bien(1, "75056", "10", 5, 2)],
                   vente=[_vente(1, "100")])
    by_region = sorted(tuple(r) for r in A.apartment_sales_by_region(model).collect())
    assert by_region == [("Autre", 2), ("Ile", 4)]
    flats = sorted(tuple(r) for r in A.region_rank_large_flats(model).collect())
    assert flats == [("Autre", 2, 10.0), ("Ile", 4, 10.0)]
    departments = sorted(tuple(r) for r in A.top_departments_price_m2(model).collect())
    assert departments == [("75", "Paris", 10.0), ("75", "Paris bis", 10.0)]


def test_names_stay_out_of_the_fact_shuffle(spark, sf001):
    from cadastra.sources.tables import Model
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(A.top_departments_price_m2(Model(spark, sf001)), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines)
                 if "Exchange hashpartitioning(id_bien" in line]
    assert len(exchanges) == 2
    for i in exchanges:
        # The operator just below each exchange lists the shuffled columns.
        assert "nom_departement" not in lines[i + 1]
    assert "nom_departement" in plan
