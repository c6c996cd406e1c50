import datetime as dt

from cadastra.plans import reference_sql
from cadastra.plans.valid_model import publish_valid_model, publish_valid_model_job
from cadastra.sources.tables import Model
from model_rows import clean_model, frames
from oracle import assert_same
import pytest


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_counts_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(publish_valid_model_job(spark, folder), reference_sql("publish_valid_model"), folder)


def test_a_lost_parent_takes_its_children_along(spark, scratch):
    sound = clean_model(spark)
    rows = {t: [tuple(r) for r in f.collect()] for t, f in sound.frames().items()}
    day = dt.date(2020, 2, 3)
    rows["region"] += [("75", None), ("84", "Rhone")]          # a nameless region and a copy
    rows["departement"] += [("01", "Ain", "75")]
    rows["commune"] += [("01004", "01", "004", "Town"), (" ", "75", "001", "Blank")]
    rows["bien"] += [(7, "01004", *[None] * 9), (8, "75056", *[None] * 9),
                     (8, "69381", *[None] * 9), (9, "75056", *[None] * 8, 3)]
    rows["vente"] += [(7, 7, 1, day, "Vente", None, 1), (8, 8, -1, None, "Vente", None, 1),
                      (None, 1, 1, day, "Vente", None, 1)]
    report = publish_valid_model(frames(spark, **rows), scratch)
    assert [tuple(r) for r in report.collect()] == [
        ("region", 4, 2, 1, 1), ("departement", 3, 2, 0, 1), ("commune", 4, 2, 0, 2),
        ("population_commune", 2, 2, 0, 0), ("type_local", 2, 2, 0, 0), ("bien", 6, 2, 0, 4),
        ("vente", 5, 2, 0, 3)]
    published = Model(spark, scratch)
    reasons = {t: {r[0]: sorted(r["reasons"]) for r in published[f"quarantine_{t}"].collect()}
               for t in ("region", "departement", "commune", "bien", "vente")}
    assert reasons == {
        "region": {"75": ["nom_region: not_null"]},
        "departement": {"01": ["code_region: no_valid_region"]},
        "commune": {"01004": ["code_departement: no_valid_departement"], " ": ["id_commune: blank_key"]},
        "bien": {7: ["id_commune: no_valid_commune"], 8: ["id_bien: shared_key"],
                 9: ["code_type_local: no_valid_type_local"]},
        "vente": {7: ["id_bien: no_valid_bien"],
                  8: ["date_mutation: not_null", "id_bien: no_valid_bien", "numero_disposition: non_negative"],
                  None: ["id_vente: blank_key", "id_vente: not_null"]}}


def test_its_own_output_is_published_whole(spark, odd, scratch):
    first = publish_valid_model(Model(spark, odd), scratch).collect()
    again = publish_valid_model(Model(spark, scratch), f"{scratch}/again").collect()
    for one, other in zip(first, again):
        assert tuple(other)[1:] == (one["rows_published"], one["rows_published"], 0, 0)


def test_an_empty_model_is_published_empty(spark, scratch):
    rows = publish_valid_model(frames(spark), scratch).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0)] * 7
