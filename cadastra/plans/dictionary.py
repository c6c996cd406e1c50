"""The data dictionary: every field of the extracts and the model, with how
completely and how variously it is filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.functions.cleaning import strip_space
from cadastra.sources import raw as R
from cadastra.sources.tables import Model

# Size of the distinct-value sketches: 2^14 registers, about 0.8% error.
SKETCH_BITS = 14


def key_role(table: str, column: str) -> str | None:
    """``PK``, ``FK`` or ``PK, FK`` for a key column of the model."""
    roles = [role for role, holds in (
        ("PK", contract.PRIMARY_KEYS.get(table) == column),
        ("FK", any((r.child, r.child_column) == (table, column)
                   for r in contract.RELATIONS))) if holds]
    return ", ".join(roles) or None


def describe_fields(frame: DataFrame, table: str) -> DataFrame:
    """One row per column of ``frame`` but ``source_row``, from a single scan.

    A cell is missing when it is null or, for text, holds white space only.
    No cell value appears in the result.
    """
    fields = [(name, kind) for name, kind in frame.dtypes if name != R.ROW]
    measures = []
    for i, (name, kind) in enumerate(fields):
        cell = F.col(f"`{name}`")
        if kind == "string":
            cell = F.when(strip_space(cell) != "", cell)
        length = F.max(F.char_length(cell)) if kind == "string" else F.lit(None)
        measures.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"),
            F.lit(key_role(table, name)).cast("string").alias("key_role"),
            (F.count(F.lit(1)) - F.count(cell)).alias("missing_rows"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
                cell.cast("string"), F.lit(SKETCH_BITS))), F.lit(0))
            .cast("double").alias("distinct_values"),
            length.cast("bigint").alias("max_length")))
    return frame.agg(F.array(*measures).alias("fields")).select(F.inline("fields"))


def field_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the three extracts, then the seven model tables."""
    sources = [describe_fields(spark.read.parquet(path), R.SOURCE_FILES[name])
               for name, path in R.source_paths(data_dir).items()]
    model = Model(spark, data_dir)
    return reduce(DataFrame.unionByName, sources + [
        describe_fields(model[t], t) for t in contract.TABLES])
