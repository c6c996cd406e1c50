"""Validation jobs: single checks, the publish gate and the check suites.

The suites put many small checks in one plan; checks that share a table's
key aggregation or an anti-join reuse it, so each table is shuffled once per
measure family however many rows of the report depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import quality as Q
from cadastra.sources.tables import Model

REPORT_COLUMNS = ("check_name", "table_name", "measure", "expected", "status")


# Order of rows inside one check: model tables, then relations.
_ROW_ORDER = list(contract.TABLES) + [rel.name for rel in contract.RELATIONS]


def _rows(frame: DataFrame, check: str, table, measure, expected) -> DataFrame:
    """Shape check output as report rows."""
    table_col = (F.lit(None).cast("string") if table is None
                 else (F.col(table) if isinstance(table, str) else table))
    return frame.select(
        F.lit(check).alias("check_name"), table_col.alias("table_name"),
        measure.cast("bigint").alias("measure"),
        expected.cast("bigint").alias("expected"))


def _report(parts: Sequence[DataFrame], overall: bool = False) -> DataFrame:
    body = Q._ordered_union(list(parts)).withColumn(
        "status", Q.status(F.col("measure") == F.col("expected")))
    order = F.array(*[F.lit(name) for name in _ROW_ORDER])
    body = body.withColumn("_sub", F.coalesce(
        F.array_position(order, F.col("table_name")), F.lit(0)))
    if overall:
        last = body.agg(F.count_if(F.col("status") == Q.FAIL)
                        .cast("bigint").alias("measure")).select(
            F.lit("overall").alias("check_name"),
            F.lit(None).cast("string").alias("table_name"), "measure",
            F.lit(0).cast("bigint").alias("expected"),
            Q.status(F.col("measure") == 0).alias("status"),
            F.lit(len(parts)).alias("_ord"), F.lit(0).cast("bigint").alias("_sub"))
        body = body.unionByName(last)
    return (body.orderBy("_ord", "_sub").select(*REPORT_COLUMNS))


def _sensitive_count(model: Model, patterns) -> DataFrame:
    return (Q.check_sensitive_columns(model, patterns=patterns)
            .agg(F.count(F.lit(1)).alias("n")))


def warehouse_validation_suite(model: Model,
                               expected: dict[str, int] | None = None
                               ) -> DataFrame:
    """Counts, null keys, duplicate key values, orphan rows and privacy."""
    keys = Q.all_key_stats(model, ordered=False)
    return _report([
        _rows(Q.check_row_counts(model, expected), "row_count", "table_name",
              F.col("actual"), F.col("expected")),
        _rows(keys, "null_keys", "table_name", F.col("empty_keys"), F.lit(0)),
        _rows(keys, "duplicate_keys", "table_name", F.col("duplicate_keys"),
              F.lit(0)),
        _rows(Q.check_orphan_rows(model), "orphan_rows", "check_name",
              F.col("orphan_rows"), F.lit(0)),
        _rows(_sensitive_count(model, contract.SENSITIVE_PATTERNS),
              "sensitive_columns", None, F.col("n"), F.lit(0)),
    ])


def database_validation_suite(model: Model,
                              expected: dict[str, int] | None = None
                              ) -> DataFrame:
    """Structure, counts, surplus keys, orphans, dates, types and privacy."""
    keys = Q.all_key_stats(model, ordered=False)
    dates = Q.check_date_range(model)
    return _report([
        Q.contract_summary(model).select(
            "check_name", F.lit(None).cast("string").alias("table_name"),
            "measure", "expected"),
        _rows(Q.check_row_counts(model, expected), "row_count", "table_name",
              F.col("actual"), F.col("expected")),
        _rows(keys, "surplus_rows", "table_name",
              F.col("surplus_rows") + F.col("null_values"), F.lit(0)),
        _rows(Q.check_orphan_rows(model), "orphan_rows", "check_name",
              F.col("orphan_rows"), F.lit(0)),
        _rows(dates, "date_range", None, F.col("_measure"), F.lit(0)),
        _rows(Q.check_type_domain(model), "type_domain", None,
              F.col("types_inattendus"), F.lit(0)),
        _rows(_sensitive_count(model, ("acquereur", "acheteur", "buyer")),
              "sensitive_columns", None, F.col("n"), F.lit(0)),
    ])


def model_validation_report(model: Model,
                            expected: dict[str, int] | None = None) -> DataFrame:
    """Every model check in one report with an overall verdict.

    Failing checks are rows of the report, not errors, so the report is
    complete even when the model is broken.
    """
    keys = Q.all_key_stats(model, ordered=False)
    dates = Q.check_date_range(model)
    return _report([
        _rows(Q.check_row_counts(model, expected), "row_count", "table_name",
              F.col("actual"), F.col("expected")),
        _rows(keys, "null_keys", "table_name", F.col("empty_keys"), F.lit(0)),
        _rows(keys, "duplicated_rows", "table_name",
              F.col("duplicated_rows"), F.lit(0)),
        _rows(Q.check_orphan_rows(model, strict=True), "orphan_rows",
              "check_name", F.col("orphan_rows"), F.lit(0)),
        _rows(Q.check_orphan_values(model), "orphan_values", "check_name",
              F.col("orphan_values"), F.lit(0)),
        _rows(dates, "date_range", None, F.col("_measure"), F.lit(0)),
        _rows(Q.check_type_domain(model), "type_domain", None,
              F.col("types_inattendus"), F.lit(0)),
        _rows(_sensitive_count(model, contract.SENSITIVE_PATTERNS),
              "sensitive_columns", None, F.col("n"), F.lit(0)),
    ], overall=True)


def validate_gate(model: Model) -> DataFrame:
    """One row per failed publishing rule, in checking order.

    Rules: per table ``empty_key`` then ``repeated_key``; then per relation
    ``orphan_values``.  No row means the model may be published.  The key
    rules of all tables come from one pass of the key measures.
    """
    tables = F.array(*[F.lit(t) for t in contract.TABLES])
    keys = F.create_map(*[x for t in contract.TABLES
                          for x in (F.lit(t), F.lit(contract.PRIMARY_KEYS[t]))])
    position = F.array_position(tables, F.col("table_name"))
    column = F.element_at(keys, F.col("table_name"))

    def rule(name: str, measure: str, offset: int):
        return F.struct(F.lit(name).alias("rule"),
                        F.col("table_name").alias("table_name"),
                        column.alias("column_name"),
                        F.col(measure).cast("bigint").alias("violations"),
                        (position * 2 + offset).alias("_sub"))

    key_rules = Q.all_key_stats(model, ordered=False).select(F.inline(F.array(
        rule("empty_key", "empty_keys", 0), rule("repeated_key", "repeated_key", 1))))
    parts = [key_rules]
    for i, rel in enumerate(contract.RELATIONS):
        parts.append(Q.orphan_values(model, rel).select(
            F.lit("orphan_values").alias("rule"),
            F.lit(rel.child).alias("table_name"),
            F.lit(rel.child_column).alias("column_name"),
            F.col("orphan_values").alias("violations"),
            F.lit(1000 + i).cast("bigint").alias("_sub")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return (stacked.where(F.col("violations") > 0).orderBy("_sub")
            .select("rule", "table_name", "column_name", "violations"))


class ValidationError(RuntimeError):
    """Raised when the publish gate finds a broken key or relation."""


def enforce_gate(model: Model) -> None:
    """Raise :class:`ValidationError` naming the first failed rule, if any."""
    failures = validate_gate(model).limit(1).collect()
    if failures:
        first = failures[0]
        raise ValidationError(
            f"{first['rule']} in {first['table_name']}.{first['column_name']}:"
            f" {first['violations']} violation(s)")


# --------------------------------------------------------------------------
# Jobs over a folder of model tables


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(spark, data_dir)


def check_row_counts_job(spark, data_dir):
    return Q.check_row_counts(_model(spark, data_dir))


def check_null_keys_job(spark, data_dir):
    return Q.check_null_keys(_model(spark, data_dir))


def check_duplicate_key_values_job(spark, data_dir):
    return Q.check_duplicate_key_values(_model(spark, data_dir))


def check_surplus_key_rows_job(spark, data_dir):
    return Q.check_surplus_key_rows(_model(spark, data_dir))


def check_duplicated_key_rows_job(spark, data_dir):
    return Q.check_duplicated_key_rows(_model(spark, data_dir))


def key_checks_combined_job(spark, data_dir):
    return Q.key_checks_combined(_model(spark, data_dir))


def check_orphan_rows_job(spark, data_dir):
    return Q.check_orphan_rows(_model(spark, data_dir))


def check_orphan_values_job(spark, data_dir):
    return Q.check_orphan_values(_model(spark, data_dir))


def orphan_checks_combined_job(spark, data_dir):
    return Q.orphan_checks_combined(_model(spark, data_dir))


def approx_distinct_keys_job(spark, data_dir):
    return Q.approx_distinct_keys(_model(spark, data_dir))


def check_date_range_job(spark, data_dir):
    return Q.check_date_range_result(_model(spark, data_dir))


def check_type_domain_job(spark, data_dir):
    return Q.check_type_domain(_model(spark, data_dir))


def check_column_rules_job(spark, data_dir):
    return Q.check_column_rules(_model(spark, data_dir))


def check_sensitive_columns_job(spark, data_dir):
    """Model tables and the raw sale extract, whose buyer column must show."""
    model = _model(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/dvf_source.parquet")
    return Q.check_sensitive_columns(model, extra={"dvf_source": raw})


def check_model_contract_job(spark, data_dir):
    return Q.check_model_contract(_model(spark, data_dir))


def validate_gate_job(spark, data_dir):
    return validate_gate(_model(spark, data_dir))


def warehouse_validation_suite_job(spark, data_dir):
    return warehouse_validation_suite(_model(spark, data_dir))


def database_validation_suite_job(spark, data_dir):
    return database_validation_suite(_model(spark, data_dir))


def model_validation_report_job(spark, data_dir):
    """The full report, written to the shared folder and read back, so it
    exists even when checks fail."""
    from cadastra.session import new_work_path
    out = new_work_path(spark, "validation-report")
    report = model_validation_report(_model(spark, data_dir))
    report.withColumn("_ord", F.monotonically_increasing_id()).coalesce(1) \
        .write.parquet(out)
    return spark.read.parquet(out).orderBy("_ord").drop("_ord")
