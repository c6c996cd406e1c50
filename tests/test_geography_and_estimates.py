import datetime as dt
import math
from decimal import Decimal
from statistics import median

import pytest

from cadastra.plans import prepare as P
from cadastra.plans.estimates import estimate_sale_values
from cadastra.plans.geography import refresh_geography, refresh_geography_job
from cadastra.sources import snapshots
from cadastra.sources.tables import Model
from model_rows import clean_model, frames


def test_parents_stay_while_something_refers_to_them(spark, scratch):
    model = {t: [tuple(r) for r in f.collect()] for t, f in clean_model(spark).frames().items()}
    model["region"] += [("93", "Unused"), ("94", "Corse"), ("94", "Corse")]
    model["departement"] += [("2A", "Sud", "94"), ("83", "Var", "93")]
    model["commune"] += [("2A004", "2A", "004", "Ajaccio"), ("83001", "83", "001", "Gone")]
    model["bien"] += [(3, "2A004", *[None] * 9)]
    geo = spark.createDataFrame(
        [(1, "11", "Ile", "75", "Paris", "75056", "Paris Ville"), (2, "84", "Rhone", "69", "Rhone", "69381", "Lyon"),
         (3, "84", "Rhone", "01", "Ain", "01004", "New")],
        "source_row long, reg_code string, reg_nom string, dep_code string, dep_nom string, "
        "com_code string, com_nom string")
    snapshots.commit(spark, scratch, frames(spark, **model).frames())
    found = refresh_geography(Model(spark, scratch), geo, scratch)
    assert [tuple(r) for r in found.collect()] == [
        ("commune", "01004", "added"), ("commune", "2A004", "kept"), ("commune", "75056", "changed"),
        ("commune", "83001", "removed"), ("departement", "01", "added"), ("departement", "2A", "kept"),
        ("departement", "83", "removed"), ("region", "93", "removed"), ("region", "94", "kept")]
    refreshed = Model(spark, scratch)
    assert refreshed["bien"].count() == 3
    assert sorted(r["id_commune"] for r in refreshed["commune"].collect()) == ["01004", "2A004", "69381", "75056"]
    again = refresh_geography(refreshed, geo, scratch).collect()
    assert {(r["key_value"], r["change"]) for r in again} == {("2A004", "kept"), ("2A", "kept"), ("94", "kept")}


def plain_changes(tables, new):
    """The same with sets, from the communes up to the regions."""
    children = {"commune": {r["id_commune"] for t in ("bien", "population_commune") for r in tables[t]}}
    out = set()
    for table, parent, parent_key in (("commune", "departement", "code_departement"),
                                      ("departement", "region", "code_region"), ("region", None, None)):
        old, fresh = {}, {r[0]: tuple(r) for r in new[table]}
        for r in tables[table]:
            old.setdefault(r[0], set()).add(tuple(r))
        kept = {k for k in set(old) - set(fresh) if k in children[table]}
        out |= {(table, k, "kept" if k in kept else "removed") for k in set(old) - set(fresh)}
        out |= {(table, k, "added") for k in set(fresh) - set(old)}
        out |= {(table, k, "changed") for k in set(old) & set(fresh) if old[k] != {fresh[k]}}
        if parent:
            place = list(new[table][0].__fields__).index(parent_key)
            children[parent] = {r[place] for r in fresh.values()} | {x[place] for k in kept for x in old[k]}
    return out


def test_changes_of_the_tables_equal_plain_sets(spark, odd):
    model = Model(spark, odd)
    tables = {t: model[t].select(*{"bien": ["id_commune"]}.get(t, ["*"])).collect()
              for t in ("region", "departement", "commune", "population_commune", "bien")}
    new = {t: getattr(P, f"dim_{t}_build_job")(spark, odd).collect() for t in ("region", "departement", "commune")}
    found = {tuple(r) for r in refresh_geography_job(spark, odd).collect()}
    assert found == plain_changes(tables, new) and len(found) > 20


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_estimates_beat_the_plain_guess(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    model = Model(spark, folder)
    rows = estimate_sale_values(model, f"{scratch}/errors").collect()
    cut = dt.date(2020, 6, 1)
    sales = [r for r in model["vente"].collect() if r["date_mutation"] and r["date_mutation"] >= cut]
    assert sorted(map(str, (tuple(r)[:4] for r in rows))) == sorted(
        str((r["id_vente"], r["id_bien"], r["date_mutation"], r["valeur_fonciere"])) for r in sales)
    areas = {r["id_bien"] for r in model["bien"].collect() if (r["surface_reelle_bati"] or 0) > 0}
    for r in rows:
        assert (r["valeur_estimee"] is not None) == (r["id_bien"] in areas)
        assert r["valeur_estimee"] is None or 0 < r["valeur_estimee"] < math.inf
    errors = [abs(r["valeur_estimee"] - float(r["valeur_fonciere"])) / float(r["valeur_fonciere"])
              for r in rows if r["valeur_estimee"] and (r["valeur_fonciere"] or 0) > 0]
    report = spark.read.parquet(f"{scratch}/errors").first()
    assert report["median_error"] == pytest.approx(median(errors), abs=0.01)
    assert median(errors) < 0.7 * report["plain_median_error"]


def test_later_values_do_not_change_estimates(spark, scratch):
    rows = {t: [tuple(r) for r in f.collect()] for t, f in clean_model(spark).frames().items()}
    rows["vente"] += [(3, 2, 1, dt.date(2020, 6, 2), "Vente", None, 1), (4, 9, 1, dt.date(2020, 6, 2), "Vente", Decimal(5), 1)]
    one = estimate_sale_values(frames(spark, **rows), f"{scratch}/one").collect()
    assert {r["id_vente"]: round(r["valeur_estimee"] or 0) for r in one} == {2: 900000, 3: 900000, 4: 0}
    assert estimate_sale_values(frames(spark), f"{scratch}/none").collect() == []
