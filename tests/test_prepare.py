import pytest
from pyspark.sql import functions as F

from cadastra.functions import cleaning as C
from cadastra.operators import normalise as N
from cadastra.plans import prepare as P
from cadastra.plans import reference_sql
from cadastra.sources import raw as R

UNORDERED = {"clean_text_cells", "clean_code_cells", "clean_integer_cells",
             "clean_decimal_cells", "clean_date_cells", "commune_key_build",
             "buyer_column_removal", "known_commune_filter"}
JOBS = sorted(UNORDERED | {"raw_source_ingest", "dim_region_build", "dim_departement_build",
                           "dim_commune_build", "dim_population_build", "sale_surrogate_ids",
                           "dim_property_type_build", "fact_property_build",
                           "fact_sale_build"})


def _geo(spark, rows):
    cols = "source_row long, reg_code string, reg_nom string, dep_code string, " \
           "dep_nom string, com_code string, com_nom string"
    return spark.createDataFrame(rows, cols)


def test_first_source_row_wins(spark):
    # ('1', first) and ('01', second) give ('01', first); a later renamed
    # repeat of a commune never wins.
    geo = _geo(spark, [(2, "01", "second", "6", "B", "6088", "Later"),
                       (1, "1", "first", "6.0", "A", "06088", "Earlier"),
                       (3, None, None, None, None, None, None)])
    assert [tuple(r) for r in N.dim_region(geo).collect()] == [("01", "first")]
    assert [tuple(r) for r in N.dim_commune(geo).collect()] == [("06088", "06", "088", "Earlier")]


def test_property_type_greatest_label(spark):
    raw = spark.createDataFrame(
        [("1", None), ("1", "Maison"), ("1", "Villa"), ("3", " "), ("9", None), ("x", "Y")],
        "code_type_local string, type_local string")
    lines = raw.select(C.clean_integer("code_type_local").alias("code_type_local"),
                       C.clean_text("type_local").alias("libelle_type_local"))
    rows = [tuple(r) for r in N.dim_property_type(lines).collect()]
    assert rows == [(1, "Villa"), (3, "Dépendance"), (9, "Non renseigné")]


def test_ids_gap_free_under_any_partitioning(spark):
    rows = spark.range(1, 5000).selectExpr("id * 3 AS source_row") \
        .where("source_row % 7 <> 0")
    expected = [r[0] for r in rows.orderBy("source_row").collect()]
    for parts, bucket in ((1, 1 << 20), (9, 64), (4, 1000), (3, None)):
        numbered = N.number_rows(rows.repartition(parts), bucket_rows=bucket)
        got = numbered.orderBy("source_row").collect()
        assert [r["source_row"] for r in got] == expected
        assert [r["id_vente"] for r in got] == list(range(1, len(expected) + 1))


def test_missing_required_columns_are_named_sorted(spark):
    frame = spark.createDataFrame([(1, "x")], "source_row long, reg_code string")
    with pytest.raises(R.MissingColumnsError, match="com_code, com_nom, dep_code, dep_nom, reg_nom"):
        R.require_columns(frame, R.REQUIRED["geography"], "geography")


def test_missing_source_fails(spark, scratch):
    paths = R.source_paths(scratch)
    with pytest.raises(FileNotFoundError):
        R.read_sources(spark, paths)


def test_prepare_publishes_seven_tables_without_buyer(spark, odd, scratch):
    counts, rejected = P.prepare_clean_model(spark, R.source_paths(odd), f"{scratch}/model")
    rows = [tuple(r) for r in counts.collect()]
    assert [r[0] for r in rows] == ["region", "departement", "commune", "population_commune",
                                    "type_local", "bien", "vente"]
    assert rejected > 0
    from cadastra.sources.publish import read_published
    published = read_published(spark, f"{scratch}/model")
    written, bien = published["vente"], published["bien"]
    assert "nom_acquereur" not in written.columns
    assert all("acqu" not in c for t in rows for c in published[t[0]].columns)
    assert dict(rows)["vente"] == written.count() == bien.count()
    ids = [r[0] for r in written.select("id_vente").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_gate_failure_writes_nothing(spark, odd, scratch, monkeypatch):
    from cadastra.plans import validation as V

    def failing(model):
        raise V.ValidationError("made-up failure for the test")
    monkeypatch.setattr(P, "enforce_gate", failing)
    with pytest.raises(V.ValidationError):
        P.prepare_clean_model(spark, R.source_paths(odd), f"{scratch}/never")
    import os
    assert not os.path.exists(f"{scratch}/never")


def test_raw_top_departments_equals_model_answer(spark, odd):
    from cadastra.plans import analytics as A
    prepared = P.build_model(R.read_sources(spark, R.source_paths(odd)))
    expected = A.top_departments_price_m2(prepared.model(spark)).collect()
    assert P.raw_top_departments_price_m2_job(spark, odd).collect() == expected


def test_csv_extracts_keep_leading_zeros_and_drop_buyer(spark, scratch):
    # Made-up extracts for the test: invented places and an invented buyer.
    dvf_cols = ["source_row"] + list(R.REQUIRED["dvf"]) + ["nom_acquereur"]
    line = {"source_row": "1", "code_departement": "01", "code_commune": "004",
            "code_type_local": "2", "type_local": "Appartement", "no_voie": "3",
            "btq": "", "type_de_voie": "RUE", "voie": "DES TESTS", "code_postal": "01000",
            "surface_carrez_du_1er_lot": "", "surface_reelle_bati": "40",
            "nombre_pieces_principales": "2", "no_disposition": "000001",
            "date_mutation": "02/01/2020", "nature_mutation": "Vente",
            "valeur_fonciere": "100 000,00", "nombre_de_lots": "1",
            "nom_acquereur": "INVENTED BUYER"}
    empty = {c: "" for c in dvf_cols} | {"source_row": "2"}
    with open(f"{scratch}/dvf.csv", "w", encoding="utf-8") as out:
        out.write(",".join(dvf_cols) + "\n")
        out.write(",".join(line[c] for c in dvf_cols) + "\n")
        out.write(",".join(empty[c] for c in dvf_cols) + "\n")
    with open(f"{scratch}/geo.csv", "w", encoding="utf-8") as out:
        out.write("source_row,reg_code,reg_nom,dep_code,dep_nom,com_code,com_nom\n")
        out.write("1,84,Invented Region,01,Invented Dep,01004,Invented Town\n")
    with open(f"{scratch}/pop.csv", "w", encoding="utf-8") as out:
        out.write("source_row,CODDEP,CODCOM,PMUN,PCAP,PTOT\n")
        out.write("1,01,004,1 200,10,1 210\n")
    sources = R.read_sources(spark, {"dvf": f"{scratch}/dvf.csv",
                                     "geography": f"{scratch}/geo.csv",
                                     "population": f"{scratch}/pop.csv"})
    assert sources["dvf"].count() == 1
    tables = P.build_model(sources).tables
    assert [tuple(r) for r in tables["commune"].collect()] == [
        ("01004", "01", "004", "Invented Town")]
    vente = tables["vente"].first()
    assert str(vente["date_mutation"]) == "2020-02-01"
    assert str(vente["valeur_fonciere"]) == "100000.00"
    assert tables["population_commune"].first()["population_totale"] == 1210
    assert all("acqu" not in c for f in tables.values() for c in f.columns)


def test_numbering_gives_no_task_more_lines_as_an_extract_grows(spark):
    rows = N.number_rows(spark.range(3_000_000).withColumnRenamed("id", "source_row"))
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.min("id_vente").alias("first"), F.max("id_vente").alias("last"),
        F.max(F.abs(F.col("id_vente") - F.col("source_row") - 1)).alias("off")).orderBy("task").collect()
    assert max(t["n"] for t in tasks) < 300_000 and not any(t["off"] for t in tasks)
    assert all(a["last"] + 1 == b["first"] for a, b in zip(tasks, tasks[1:]))


def test_sorting_by_id_gives_no_task_more_rows_as_a_table_grows(spark):
    sales = N.in_key_order("vente", spark.range(3_000_000).selectExpr("3000000 - id AS id_vente"))
    tasks = sales.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.min("id_vente").alias("first"),
        F.max("id_vente").alias("last")).orderBy("task").collect()
    assert max(t["n"] for t in tasks) < 350_000
    assert all(a["last"] + 1 == b["first"] for a, b in zip(tasks, tasks[1:]))
