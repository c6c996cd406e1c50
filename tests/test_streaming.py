from pyspark.sql import functions as F

from cadastra.operators import normalise as N
from cadastra.plans import analytics as A
from cadastra.plans import prepare as P
from cadastra.sources import raw as R
from cadastra.sources.tables import Model
from cadastra.streaming import quarter_growth as QG
from cadastra.streaming import sales_ingest as SI


def _split(frame, column, bounds, folder):
    """Write ``frame`` as one Parquet file per range of ``column``."""
    for i, (low, high) in enumerate(bounds):
        (frame.where((F.col(column) >= low) & (F.col(column) < high)).coalesce(1)
         .write.parquet(f"{folder}/part{i:02d}"))


def test_quarter_counts_survive_batches_and_restart(spark, scratch, odd):
    vente = Model(spark, odd)["vente"]
    ids = vente.agg(F.min("id_bien"), F.max("id_bien")).first()
    step = (ids[1] - ids[0]) // 4 + 1
    bounds = [(ids[0] + i * step, ids[0] + (i + 1) * step) for i in range(4)]
    source = f"{scratch}/source"
    # Later files hold older dates too: the split is by property id, not date.
    _split(vente.where("id_bien IS NOT NULL"), "id_bien", bounds[:2], source)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    src_files = f"{source}/*"
    QG.run_quarter_growth(spark, src_files, sink, ckpt, files_per_batch=1)
    _split(vente.where("id_bien IS NOT NULL"), "id_bien", bounds[2:], f"{source}/late")
    final = QG.run_quarter_growth(spark, f"{source}/{{part*,late/part*}}", sink, ckpt,
                                  files_per_batch=1).first()
    rerun = QG.run_quarter_growth(spark, f"{source}/{{part*,late/part*}}", sink, ckpt).first()
    expected = A.quarter_sales_growth(
        Model.from_frames(spark, {"vente": vente.where("id_bien IS NOT NULL")})).first()
    assert tuple(final) == tuple(expected) == tuple(rerun)


def test_sales_ingest_matches_batch_build_in_any_batches(spark, scratch, odd):
    paths = R.source_paths(odd)
    dvf = R.read_text_table(spark, paths["dvf"])
    n = dvf.count()
    source = f"{scratch}/dvf"
    bounds = [(0, n // 5), (n // 5, n // 2), (n // 2, n + 10)]
    _split(dvf, "source_row", bounds[:2], source)
    geo = R.drop_empty_rows(R.read_text_table(spark, paths["geography"]))
    commune = N.dim_commune(geo)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    SI.run_sales_ingest(spark, f"{source}/*", commune, sink, ckpt, files_per_batch=1)
    _split(dvf, "source_row", bounds[2:], f"{source}/more")
    got = SI.run_sales_ingest(spark, f"{source}/{{part*,more/part*}}", commune, sink, ckpt,
                              files_per_batch=1)
    expected = P.fact_sale_build_job(spark, odd)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]
    bien = SI.read_ingested(spark, sink, "bien")
    assert bien.count() == expected.count()
    progress = SI.rejected_lines(spark, sink).collect()
    assert len(progress) == 3 and sum(r["rejected"] for r in progress) > 0
