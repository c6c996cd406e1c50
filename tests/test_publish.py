import pytest
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import maintenance as M
from cadastra.sources import publish as P
from cadastra.sources.tables import Model
from model_rows import clean_model


def test_publication_switches_only_when_complete(spark, scratch, odd):
    first = P.publish_model(clean_model(spark).frames(), scratch)
    assert [r["row_count"] for r in first.collect()] == [2] * 7
    version = P.current_version(spark, scratch)

    broken = Model(spark, odd).frames()
    broken["vente"] = broken["vente"].withColumn(
        "date_mutation", F.assert_true(F.lit(False)).cast("date"))
    with pytest.raises(Exception):
        P.publish_model(broken, scratch)
    assert P.current_version(spark, scratch) == version
    assert P.read_published(spark, scratch)["bien"].count() == 2

    second = P.publish_model(Model(spark, odd).frames(), scratch)
    assert P.current_version(spark, scratch) != version
    counts = {r["table_name"]: r["row_count"] for r in second.collect()}
    assert counts["vente"] == Model(spark, odd)["vente"].count()


def test_sale_layout_keeps_every_row(spark, scratch, odd):
    vente = Model(spark, odd)["vente"]
    months = P.write_sale_layout(vente, f"{scratch}/layout", partitions=5).collect()
    assert sum(r["row_count"] for r in months) == vente.count()
    back = spark.read.parquet(f"{scratch}/layout").drop("sale_month")
    assert back.select(*vente.columns).exceptAll(vente).count() == 0
    assert vente.exceptAll(back.select(*vente.columns)).count() == 0
    assert "2019-11" in {r["sale_month"] for r in months}


def test_warehouse_load_types_and_reset(spark, scratch):
    frames = clean_model(spark).frames()
    rows = [tuple(r) for r in P.warehouse_schema_load(frames, "wh_test", scratch).collect()]
    assert rows == [(t, 2, len(contract.COLUMNS[t])) for t in contract.TABLES]
    again = P.warehouse_schema_load(frames, "wh_test", scratch).collect()
    assert [r["row_count"] for r in again] == [2] * 7
    loaded = spark.table("wh_test.vente")
    assert loaded.schema == contract.SCHEMAS["vente"] or [
        (f.name, f.dataType) for f in loaded.schema] == [
        (f.name, f.dataType) for f in contract.SCHEMAS["vente"]]


def test_cascade_update_and_conflict(spark):
    dep = spark.createDataFrame([("2A", "A", "94"), ("2B", "B", "94"), ("75", "P", "11")],
                                contract.SCHEMAS["departement"])
    com = spark.createDataFrame([("2A004", "2A", "004", "x"), ("2A004", "2A", "004", "x"),
                                 ("99001", "99", "001", "orphan")], contract.SCHEMAS["commune"])
    parent, child = M.cascade_key_update(dep, "code_departement", com, "code_departement",
                                         {"2A": "201", "2B": "202"})
    assert sorted(r[0] for r in parent.collect()) == ["201", "202", "75"]
    assert [r["code_departement"] for r in child.collect()] == ["201", "201", "99"]
    with pytest.raises(M.KeyConflictError):
        M.cascade_key_update(dep, "code_departement", com, "code_departement", {"2A": "75"})


def test_restrict_delete(spark):
    com = spark.createDataFrame([("2B001", "2B", "001", "a"), ("2B002", "2B", "002", "b"),
                                 ("75056", "75", "056", "p")], contract.SCHEMAS["commune"])
    bien = spark.createDataFrame([("2B001",), ("2B001",), ("75056",)], "id_commune string")
    pop = spark.createDataFrame([("2B001",)], "id_commune string")
    requested = com.where("code_departement = '2B'").select("id_commune")
    blocked, remaining = M.restrict_delete(
        com, "id_commune", requested,
        {"bien_rows": (bien, "id_commune"), "population_rows": (pop, "id_commune")})
    assert [tuple(r) for r in blocked.collect()] == [("2B001", 2, 1)]
    assert remaining is None
    free = com.where("id_commune = '2B002'").select("id_commune")
    blocked, remaining = M.restrict_delete(
        com, "id_commune", free,
        {"bien_rows": (bien, "id_commune"), "population_rows": (pop, "id_commune")})
    assert blocked.count() == 0
    assert sorted(r[0] for r in remaining.collect()) == ["2B001", "75056"]


def test_layout_splits_a_hot_group_of_copies(spark, scratch):
    import datetime as dt
    import os
    from decimal import Decimal
    copy = (1, 1, 1, dt.date(2020, 2, 3), "Vente", Decimal("100.00"), 1)
    others = [(i, i, 1, dt.date(2020, 2, 1 + i % 27), "Vente", Decimal(i), 1)
              for i in range(2, 401)]
    vente = spark.createDataFrame([copy] * 200 + others, contract.SCHEMAS["vente"])
    months = P.write_sale_layout(vente, f"{scratch}/layout", partitions=6).collect()
    assert [tuple(r) for r in months] == [("2020-02", 599)]
    folder = f"{scratch}/layout/sale_month=2020-02"
    parts = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(parts) >= 3
    ranges = []
    for name in sorted(parts):
        values = [r[0] for r in spark.read.parquet(f"{folder}/{name}")
                  .select("valeur_fonciere").collect()]
        assert values == sorted(values)
        ranges.append((values[0], values[-1]))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_bucketed_facts_join_without_shuffle(spark, scratch, odd):
    from cadastra.plans import analytics as A
    from plan_text import plan_text
    frames = Model(spark, odd).frames()
    P.warehouse_schema_load(frames, "wh_bucketed", scratch, buckets=4)
    model = P.catalog_model(spark, "wh_bucketed")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        frame = A.apartment_sales_count(model)
        plan = plan_text(frame, "simple")
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(id_bien" not in plan
        expected = A.apartment_sales_count(Model(spark, odd)).first()[0]
        assert frame.first()[0] == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_warehouse_reset_refuses_managed_tables(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wh_foreign LOCATION '{scratch}/foreign'")
    spark.range(3).write.saveAsTable("wh_foreign.someone_elses")
    with pytest.raises(ValueError):
        P.warehouse_schema_load(clean_model(spark).frames(), "wh_foreign", scratch)
    assert spark.table("wh_foreign.someone_elses").count() == 3


@pytest.mark.parametrize("name", ["cascade_key_update", "restrict_delete", "fact_layout_write",
                                  "publish_model_parquet", "clean_file_export"])
def test_publishing_jobs_match_reference_sql(spark, odd, name):
    from cadastra.plans import publishing, reference_sql
    from oracle import assert_same
    job = getattr(publishing, f"{name}_job")
    assert_same(job(spark, odd), reference_sql(name), odd,
                ordered=name != "cascade_key_update")
