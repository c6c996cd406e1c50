import pytest
from pyspark.sql import functions as F

from cadastra.plans import reference_sql
from cadastra.sources.tables import Model
from cadastra.streaming import department_prices as DP
from oracle import assert_same


def _follow(spark, model, folder, **options):
    return DP.follow_department_prices(
        spark, f"{folder}/vente", f"{folder}/bien", model["commune"], model["departement"],
        f"{folder}/totals", f"{folder}/checkpoint", **options)


def _arrive(model, folder, table, part):
    rows = model[table].where(F.pmod(F.hash(*model[table].columns), F.lit(3)) == part)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


@pytest.mark.parametrize("order", [
    [[("vente", 0), ("vente", 1), ("vente", 2)], [("bien", 0), ("bien", 1), ("bien", 2)]],
    [[("bien", 2), ("vente", 0)], [("bien", 0), ("vente", 2), ("bien", 1), ("vente", 1)]],
])
def test_prices_equal_a_run_over_whole_tables_in_any_order(spark, scratch, odd, order):
    model = Model(spark, odd)
    for table in ("vente", "bien"):
        model[table].limit(0).write.parquet(f"{scratch}/{table}")
    for arrivals in order:
        for table, part in arrivals:
            _arrive(model, scratch, table, part)
        prices = _follow(spark, model, scratch, files_per_batch=1)
    assert_same(prices, reference_sql("stream_department_prices"), odd)
    # Nothing new has arrived: the same prices again.
    assert_same(_follow(spark, model, scratch), reference_sql("stream_department_prices"), odd)


def test_a_batch_repeated_after_a_stop_counts_once(spark, scratch, odd):
    model = Model(spark, odd)
    sink = f"{scratch}/totals"
    columns = "code_departement string, valeur_fonciere decimal(14,2), surface_reelle_bati decimal(10,2), copies long"
    rows = spark.sql("SELECT '69' AS code_departement, 300000.00BD AS valeur_fonciere, "
                     "100.00BD AS surface_reelle_bati, 1L AS copies").to(
        spark.createDataFrame([], columns).schema)
    for batch_id in (0, 0, 1, 1):
        DP.add_batch(rows, batch_id, sink)
    found = DP.department_prices(spark, sink, model["departement"]).first()
    assert (found["nombre_ventes"], found["prix_moyen_m2"]) == (2, 3000.0)
