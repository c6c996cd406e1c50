"""Small frames of literal rows built on the JVM side.

``spark.createDataFrame`` on a Python list ships the rows through Python
workers; for report rows and other small literal tables an array of literal
structs exploded on one row stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows: Sequence[Sequence],
                  schema: T.StructType) -> DataFrame:
    """A frame holding ``rows`` with exactly ``schema``."""
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
