"""Volume of arriving sale lines rejected for an unknown commune.

Each micro-batch leaves one row with its line and reject counts.  A replayed
batch writes a further attempt, of which readers keep the latest, so nothing is
counted twice and earlier rows stay as they were.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import normalise as N
from cadastra.session import new_work_path, shared_dir
from cadastra.sources import raw as R
from cadastra.streaming.sales_ingest import (PROGRESS, committed_progress,
                                             sale_line_stream)


def count_batch(batch: DataFrame, batch_id: int, commune: DataFrame,
                sink: str) -> None:
    """Write the line and reject counts of one micro-batch."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    flags = N.known_commune_flags(R.drop_empty_rows(batch), commune)
    (flags.agg(F.count(F.lit(1)).alias("lines_read"),
               F.count_if(~F.col("kept")).alias("lines_rejected"))
     .select(F.lit(batch_id).cast("bigint").alias("batch_id"),
             F.lit(attempt).alias("attempt"), "lines_read", "lines_rejected")
     .write.parquet(f"{sink}/{PROGRESS}/batch={batch_id}/attempt={attempt}"))


def follow_rejects(spark: SparkSession, dvf_path: str, commune: DataFrame,
                   sink: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Count every line available under ``dvf_path``; return the sums over all
    batches so far.  The rows per batch: ``committed_progress(spark, sink)``."""
    shared_dir(spark)
    lookup = commune.select("id_commune").distinct().checkpoint(eager=True)
    (sale_line_stream(spark, dvf_path, files_per_batch).writeStream
     .option("checkpointLocation", checkpoint)
     .foreachBatch(lambda batch, bid: count_batch(batch, bid, lookup, sink))
     .trigger(availableNow=True).start().awaitTermination())
    batches = committed_progress(spark, sink)
    if batches is None:
        none = F.lit(0).cast("bigint")
        return spark.range(1).select(none.alias("lines_read"),
                                     none.alias("lines_rejected"))
    return batches.agg(F.sum("lines_read").alias("lines_read"),
                       F.sum("lines_rejected").alias("lines_rejected"))


def stream_known_commune_rejects_job(spark: SparkSession, data_dir: str
                                     ) -> DataFrame:
    """Stream the raw sale lines and count those of unknown communes."""
    paths = R.source_paths(data_dir)
    geo = R.drop_empty_rows(R.read_text_table(spark, paths["geography"]))
    R.require_columns(geo, R.REQUIRED["geography"], "geography")
    work = new_work_path(spark, "rejects-stream")
    return follow_rejects(spark, paths["dvf"], N.dim_commune(geo),
                          f"{work}/sink", f"{work}/checkpoint")
