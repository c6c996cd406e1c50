"""Transactions, the data dictionary and the rejected volume of a stream."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from cadastra import session
from cadastra.operators import normalise as N
from cadastra.operators.transactions import SHARED_COLUMNS, sale_transactions
from cadastra.plans import dictionary
from cadastra.plans import prepare as P
from cadastra.sources import raw as R
from cadastra.streaming import rejected_volume as RV
from cadastra.streaming.sales_ingest import committed_progress


def test_a_value_on_several_lines_counts_once(spark):
    columns = ["id_vente", *N.PROPERTY_COLUMNS, *N.SALE_COLUMNS]
    kinds = dict.fromkeys(columns, "string") | {
        "id_vente": "long", "code_type_local": "long", "surface_reelle_bati": "decimal(10,2)",
        "valeur_fonciere": "decimal(14,2)"}
    flat = {"id_commune": "01001", "voie": None, "valeur_fonciere": Decimal(90),
            "code_type_local": 2, "surface_reelle_bati": Decimal(40)}
    lines = [flat, flat, flat | {"code_type_local": 3, "surface_reelle_bati": None},
             flat | {"voie": "HAUTE", "code_type_local": None, "surface_reelle_bati": None}]
    rows = [tuple((line | {"id_vente": i + 1}).get(c) for c in columns)
            for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in columns))
    got = sale_transactions(frame).orderBy("id_vente").select(
        "id_vente", "nombre_lignes", "nombre_biens", "nombre_logements", "surface_reelle_bati")
    assert [tuple(r) for r in got.collect()] == [(1, 3, 2, 1, Decimal(40)), (4, 1, 1, 0, None)]


def test_transactions_hold_every_kept_line(spark, odd):
    sales, properties = P.fact_sale_build_job(spark, odd), P.fact_property_build_job(spark, odd)
    groups = defaultdict(list)
    for row in sales.join(properties, "id_bien").collect():
        groups[tuple(row[c] for c in SHARED_COLUMNS)].append(row["id_vente"])
    got = {tuple(r[c] for c in SHARED_COLUMNS): (r["id_vente"], r["nombre_lignes"])
           for r in P.sale_transactions_build_job(spark, odd).collect()}
    assert got == {key: (min(ids), len(ids)) for key, ids in groups.items()}


def test_dictionary_measures_match_plain_counts(spark, odd):
    rows = {(r["table_name"], r["column_name"]): r
            for r in dictionary.field_dictionary_job(spark, odd).collect()}
    assert len([t for t, _ in rows if not t.endswith("_source")]) == 33
    assert rows["population_commune", "id_commune"]["key_role"] == "PK, FK"
    assert rows["vente", "valeur_fonciere"]["data_type"] == "decimal(14,2)"
    assert rows["vente", "valeur_fonciere"]["max_length"] is None
    for name, path in R.source_paths(odd).items():
        frame = spark.read.parquet(path).drop(R.ROW)
        cells = [r.asDict() for r in frame.collect()]
        for i, column in enumerate(frame.columns):
            held = [c[column] for c in cells if (c[column] or "").strip()]
            row = rows[R.SOURCE_FILES[name], column]
            assert (row["position"], row["missing_rows"]) == (i + 1, len(cells) - len(held))
            assert abs(row["distinct_values"] - len(set(held))) <= 0.05 * len(set(held))
            assert row["max_length"] == max(map(len, held), default=None)


def test_rejected_volume_is_whole_over_batches_and_restarts(spark, scratch, odd):
    paths = R.source_paths(odd)
    dvf = spark.read.parquet(paths["dvf"])
    geo = R.drop_empty_rows(R.read_text_table(spark, paths["geography"]))
    commune = N.dim_commune(geo)
    for part in range(3):
        (dvf.where(F.col(R.ROW) % 3 == part).coalesce(1)
         .write.parquet(f"{scratch}/{'late' if part == 2 else 'dvf'}/part{part}"))
    state = f"{scratch}/sink", f"{scratch}/checkpoint"
    RV.follow_rejects(spark, f"{scratch}/dvf/*", commune, *state, files_per_batch=1)
    first = {r["batch_id"]: r for r in committed_progress(spark, state[0]).collect()}
    got = RV.follow_rejects(spark, f"{scratch}/{{dvf,late}}/*", commune, *state).first()
    flags = N.known_commune_flags(R.drop_empty_rows(dvf), commune)
    assert tuple(got) == (flags.count(), flags.where("not kept").count())
    # A replayed batch counts once.
    RV.count_batch(dvf.where(F.col(R.ROW) % 3 == 2), 2, commune, state[0])
    after = {r["batch_id"]: r for r in committed_progress(spark, state[0]).collect()}
    assert len(first) == 2 and len(after) == 3 and all(after[b] == r for b, r in first.items())
    assert sum(r["lines_read"] for r in after.values()) == got["lines_read"]


def test_more_lines_take_more_tasks_to_join_into_transactions(spark, sf001, monkeypatch):
    monkeypatch.setattr(N, "TASK_ROWS", 1 << 10)
    grouped = []

    def staged(frame, label, shuffle_tasks=None):
        grouped.append(shuffle_tasks)
        return session.staged(frame, label, shuffle_tasks)

    monkeypatch.setattr(P, "staged", staged)
    found = P.sale_transactions_build_job(spark, sf001)
    assert max(filter(None, grouped)) > 20
    assert found.rdd.getNumPartitions() > 20
    ids = [r["id_vente"] for r in found.select("id_vente").collect()]
    assert ids == sorted(set(ids))
