"""Price per square metre of every department while sales and properties arrive
as two separate streams.

A sale and its property find each other however far apart they arrive: Spark's
join state keeps both sides, reduced to what a price needs.  Sales without a
value, properties without a built area or outside the known communes never enter
the state, which lies on disk (RocksDB) and not in the executors' memory.

Each batch adds its joined rows to the totals of the batch before and writes the
sums, one row per department.  A batch replayed after a stop starts from the same
earlier totals, so nothing is lost or counted twice and nothing is overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.functions.rounding import ratio_round2
from cadastra.session import shared_dir
from cadastra.sources.paths import folder_names
from cadastra.streaming import stream_source

TOTALS = ("code_departement string, sales long, value_sum decimal(32,2), "
          "area_sum decimal(32,2), attempt string")
#: Keeps the join state on disk and saves only its changes with each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_stream(spark: SparkSession, table: str, path: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """The rows of a model table as its files arrive under ``path``."""
    reader = spark.readStream.schema(contract.SCHEMAS[table])
    path, base = stream_source(spark, path)
    if base:
        reader = reader.option("basePath", base)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def priced_sales_stream(sales: DataFrame, properties: DataFrame, commune: DataFrame) -> DataFrame:
    """Every priced sale joined with its property, once both have arrived.

    ``copies`` is the number of times the property's commune is listed: so many
    rows does an inner join give.
    """
    places = (commune.where("id_commune IS NOT NULL AND code_departement IS NOT NULL")
              .groupBy("id_commune", "code_departement").agg(F.count("*").alias("copies")))
    measured = (properties.where("id_bien IS NOT NULL AND surface_reelle_bati > 0")
                .select("id_bien", "id_commune", "surface_reelle_bati")
                .join(places, "id_commune").drop("id_commune"))
    valued = (sales.where("id_bien IS NOT NULL AND valeur_fonciere IS NOT NULL")
              .select("id_bien", "valeur_fonciere"))
    return valued.join(measured, "id_bien").drop("id_bien")


def read_totals(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """The totals after a batch, as its latest complete attempt wrote them."""
    written = spark.read.schema(TOTALS).parquet(f"{sink}/batch={batch_id}")
    return written.join(written.agg(F.max("attempt").alias("attempt")), "attempt",
                        "left_semi").drop("attempt")


def add_batch(joined: DataFrame, batch_id: int, sink: str) -> None:
    """Write the totals of the batch before plus the newly joined rows."""
    copies = F.col("copies").cast("decimal(10,0)")
    totals = joined.select(
        "code_departement", F.col("copies").alias("sales"),
        (F.col("valeur_fonciere") * copies).alias("value_sum"),
        (F.col("surface_reelle_bati") * copies).alias("area_sum"))
    if batch_id:
        totals = totals.unionByName(read_totals(joined.sparkSession, sink, batch_id - 1))
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # One file, which appears whole or not at all; it has one row per department.
    (totals.groupBy("code_departement")
     .agg(F.sum("sales").alias("sales"),
          *[F.sum(c).cast("decimal(32,2)").alias(c) for c in ("value_sum", "area_sum")])
     .repartition(1).write.parquet(f"{sink}/batch={batch_id}/attempt={attempt}"))


def follow_department_prices(spark: SparkSession, sales_path: str, properties_path: str,
                             commune: DataFrame, departement: DataFrame, sink: str,
                             checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all sales and properties that have arrived; return the prices so far.

    Call it again with the same ``sink`` and ``checkpoint`` to go on with new files,
    also after a stop.  ``commune`` and ``departement`` must stay the same.
    """
    shared_dir(spark)
    joined = priced_sales_stream(
        table_stream(spark, "vente", sales_path, files_per_batch),
        table_stream(spark, "bien", properties_path, files_per_batch),
        commune.select("id_commune", "code_departement").checkpoint())
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = (joined.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, sink))
                 .trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()
    return department_prices(spark, sink, departement)


def department_prices(spark: SparkSession, sink: str, departement: DataFrame) -> DataFrame:
    """Sales and price per square metre of each department after the latest batch."""
    batches = [int(name.removeprefix("batch=")) for name in folder_names(spark, sink)]
    totals = (read_totals(spark, sink, max(batches)) if batches
              else spark.createDataFrame([], TOTALS))
    names = departement.groupBy("code_departement", "nom_departement").agg(
        F.count("*").alias("listed"))
    return (totals.join(names, "code_departement")
            .select("code_departement", "nom_departement",
                    (F.col("sales") * F.col("listed")).alias("nombre_ventes"),
                    ratio_round2("value_sum", "area_sum").alias("prix_moyen_m2"))
            .orderBy("code_departement"))
