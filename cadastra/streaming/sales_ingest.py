"""Incremental ingest of raw sale lines into numbered property and sale rows.

Lines arrive as a stream in ``source_row`` order.  Each micro-batch drops
empty lines, keeps lines of known communes (the geography is a fixed,
broadcast lookup), numbers the kept lines after the ones already committed,
and appends the property and sale rows.  Ids stay 1..N without gaps in
``source_row`` order whatever the batch boundaries.

Restart safety: every attempt of a batch writes its rows into a new folder
named after the batch and the attempt, and its progress row (kept and
rejected lines, last source row) last; the progress row commits the attempt.
Readers keep, per batch, only the latest committed attempt, so rows of an
interrupted or replayed attempt are never read and nothing is deleted.  A
batch numbers its lines after the kept lines of all earlier committed
batches, so a replay renumbers identically and nothing is counted twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions.literal import literal_frame
from cadastra.operators import normalise as N
from cadastra.sources import raw as R
from cadastra.session import shared_dir
from cadastra.sources.paths import path_exists
from cadastra.streaming import stream_source

PROGRESS = "_progress"


class OutOfOrderError(RuntimeError):
    """A batch holds lines older than lines already committed."""


def committed_progress(spark: SparkSession, sink: str) -> DataFrame | None:
    """One progress row per committed batch: its latest committed attempt."""
    path = f"{sink}/{PROGRESS}"
    if not path_exists(spark, path):
        return None
    progress = spark.read.parquet(path).drop("batch")
    latest = progress.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return progress.join(latest, ["batch_id", "attempt"], "left_semi")


def _committed(spark: SparkSession, sink: str, before: int):
    """Kept lines and last source row of batches committed before ``before``."""
    progress = committed_progress(spark, sink)
    if progress is None:
        return 0, None
    row = (progress.where(F.col("batch_id") < before)
           .agg(F.sum("kept").alias("kept"), F.max("last_row").alias("last"))
           .collect()[0])
    return int(row["kept"] or 0), row["last"]


def ingest_batch(batch: DataFrame, batch_id: int, commune: DataFrame,
                 sink: str) -> None:
    """Number and append one micro-batch of raw sale lines."""
    spark = batch.sparkSession
    offset, last = _committed(spark, sink, batch_id)
    lines = R.spread(R.drop_empty_rows(batch))
    first_row = lines.agg(F.min(R.ROW)).collect()[0][0]
    if first_row is not None and last is not None and first_row <= last:
        raise OutOfOrderError(
            f"batch {batch_id} starts at source_row {first_row}, "
            f"not after {last}")
    dvf = R.buyer_free_sales(lines)
    kept = N.clean_sale_lines(N.kept_sales(dvf, commune))
    numbered = N.number_rows(kept).withColumn(
        "id_vente", F.col("id_vente") + F.lit(offset)).checkpoint(eager=True)
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    part = f"batch={batch_id}/attempt={attempt}"
    N.fact_sale(numbered).write.parquet(f"{sink}/vente/{part}")
    N.fact_property(numbered).write.parquet(f"{sink}/bien/{part}")
    stats = lines.agg(F.count(F.lit(1)).alias("lines"),
                      F.max(R.ROW).alias("last_row")).collect()[0]
    kept_count = numbered.count()
    schema = T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kept", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("last_row", T.LongType())])
    literal_frame(
        spark, [(batch_id, attempt, kept_count,
                 int(stats["lines"]) - kept_count,
                 stats["last_row"] if stats["last_row"] is not None else last)],
        schema).coalesce(1).write.parquet(f"{sink}/{PROGRESS}/{part}")


def sale_line_stream(spark: SparkSession, dvf_path: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """The raw sale lines under ``dvf_path`` as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(dvf_path).schema)
    dvf_path, base = stream_source(spark, dvf_path)
    if base:
        reader = reader.option("basePath", base)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(dvf_path)


def run_sales_ingest(spark: SparkSession, dvf_path: str, commune: DataFrame,
                     sink: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Ingest every line available under ``dvf_path``; return the sale rows
    written so far, ordered by id."""
    lines = sale_line_stream(spark, dvf_path, files_per_batch)
    shared_dir(spark)
    lookup = commune.select("id_commune").distinct().checkpoint(eager=True)
    query = (lines.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, bid: ingest_batch(batch, bid, lookup,
                                                           sink))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_ingested(spark, sink)


def read_ingested(spark: SparkSession, sink: str, table: str = "vente"
                  ) -> DataFrame:
    """Rows of the committed attempts of ``table``, ordered by id."""
    frame = spark.read.parquet(f"{sink}/{table}")
    committed = committed_progress(spark, sink).select(
        F.col("batch_id").alias("batch"), "attempt")
    rows = frame.join(F.broadcast(committed), ["batch", "attempt"],
                      "left_semi").drop("batch", "attempt")
    return N.in_key_order(table, rows)


def rejected_lines(spark: SparkSession, sink: str) -> DataFrame:
    """Rejected (unknown commune) lines per committed batch."""
    return committed_progress(spark, sink).drop("attempt").orderBy("batch_id")


def stream_sales_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sale lines into numbered sale rows (property rows are
    written alongside)."""
    from cadastra.session import new_work_path, shared_dir
    shared_dir(spark)
    paths = R.source_paths(data_dir)
    geo = R.drop_empty_rows(R.read_text_table(spark, paths["geography"]))
    R.require_columns(geo, R.REQUIRED["geography"], "geography")
    commune = N.dim_commune(geo)
    work = new_work_path(spark, "sales-stream")
    return run_sales_ingest(spark, paths["dvf"], commune, f"{work}/sink",
                            f"{work}/checkpoint")
