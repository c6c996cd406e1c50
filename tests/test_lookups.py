import pytest
from pyspark.sql import functions as F

from cadastra.plans import lookups as L
from cadastra.plans import reference_sql
from cadastra.sources import lookups as S
from cadastra.sources.tables import Model
from oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_lookups_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(L.property_lookup_layout_job(spark, tables),
                reference_sql("property_lookup_layout"), tables, ordered=False)


def test_layout_keeps_every_row(spark, odd, scratch):
    model = Model(spark, odd)
    for table in ("bien", "vente"):
        S.write_lookup_layout(model[table], table, f"{scratch}/{table}")
        back = spark.read.parquet(f"{scratch}/{table}")
        assert back.exceptAll(model[table]).count() == 0
        assert model[table].exceptAll(back).count() == 0


def test_lookups_read_a_small_share(spark, test_data_dir, scratch):
    model = Model(spark, f"{test_data_dir}/sf0.1")
    for table in ("bien", "vente"):
        S.write_lookup_layout(model[table], table, f"{scratch}/{table}", group_bytes=1 << 17)
    commune = L.first_communes(model["bien"], ["33"])
    _, report = L.sales_of_communes(spark, scratch, commune)
    shares = {r["table_name"]: r["share"] for r in report.collect()}
    assert 0 < shares["bien"] < 0.05
    one = model["bien"].where("id_bien = 4321").select("id_bien").distinct()
    for table, most in (("vente", 0.05), ("bien", 0.25)):
        near = S.rows_near(spark, table, f"{scratch}/{table}", one)
        assert 0 < S.rows_read(near) < most * model[table].count()


def test_ranges_cover_all_ids_and_leave_out_the_widest_gaps(spark):
    ids = spark.createDataFrame([(n,) for n in (5, 6, 9, 100, 101, 5000, None, 5)], "id long")
    assert S.id_ranges(ids, ranges=3) == [(5, 9), (100, 101), (5000, 5000)]
    assert S.id_ranges(ids, ranges=1) == [(5, 5000)]
    assert S.id_ranges(ids.where("id < 0")) == []
    many = spark.range(0, 100_000, 7)
    covered = S.id_ranges(many, ranges=10, cells=50)
    assert len(covered) <= 10 and many.where(~S._within("id", covered)).isEmpty()


def test_no_commune_gives_no_rows(spark, odd):
    assert L.property_lookup_layout_job(spark, odd, communes=["none"]).isEmpty()
