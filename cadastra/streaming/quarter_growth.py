"""Quarter sale counts and growth, kept up to date while sales stream in.

The stream keeps one global aggregate (sales of each quarter of the
half-year) in Spark's state store.  There is no watermark: a late sale,
dated before sales already seen, still counts, and the state is one row
whatever the volume.  The checkpoint records which input has been counted,
so a restarted query resumes without counting a row twice or losing one.
Every batch appends the complete totals to a new folder; the latest one is
the answer, so a replayed batch only adds another copy and nothing is
deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.plans.analytics import quarter_bounds, with_growth
from cadastra.streaming import stream_source


def quarter_totals_stream(sales: DataFrame, start=contract.PERIOD_START,
                          end=contract.PERIOD_END) -> DataFrame:
    """Streaming aggregate: running ``ventes_t1`` and ``ventes_t2``."""
    first, second, last = quarter_bounds(start, end)
    d = F.col("date_mutation")
    return (sales.where(d.between(first, last))
            .agg(F.count_if(d < F.lit(second)).alias("ventes_t1"),
                 F.count_if(d >= F.lit(second)).alias("ventes_t2")))


def run_quarter_growth(spark: SparkSession, source_path: str, sink_path: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       **period) -> DataFrame:
    """Count every sale available under ``source_path`` and return the
    current totals with their growth.

    Runs with an available-now trigger (all current input, in as many
    batches as the source cuts, then stop); call again to pick up new files.
    """
    reader = spark.readStream.schema(contract.SCHEMAS["vente"])
    source_path, base = stream_source(spark, source_path)
    if base:
        reader = reader.option("basePath", base)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = quarter_totals_stream(reader.parquet(source_path), **period)

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        with_growth(batch).withColumn("_batch", F.lit(batch_id).cast("bigint")) \
            .withColumn("_attempt", F.lit(attempt)).coalesce(1) \
            .write.parquet(f"{sink_path}/attempt={attempt}")

    query = (totals.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_totals(spark, sink_path)


def latest_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    """The totals written by the latest batch (and its latest attempt)."""
    totals = spark.read.parquet(sink_path).drop("attempt")
    newest = totals.agg(F.max(F.struct("_batch", "_attempt")).alias("_m"))
    return (totals.join(newest, (F.col("_batch") == F.col("_m._batch"))
                        & (F.col("_attempt") == F.col("_m._attempt")),
                        "left_semi")
            .select("ventes_t1", "ventes_t2", "taux_evolution_pourcentage"))


def stream_quarter_sales_growth_job(spark: SparkSession, data_dir: str
                                    ) -> DataFrame:
    """Stream the sale table through the live quarter counts."""
    from cadastra.session import new_work_path
    work = new_work_path(spark, "quarter-stream")
    return run_quarter_growth(spark, f"{data_dir.rstrip('/')}/vente.parquet",
                              f"{work}/totals", f"{work}/checkpoint")
