"""Data-quality checks over the seven-table model.

Each check returns a small DataFrame with one row per table, relation or
rule.  The per-table key measures all derive from one aggregation of the
table by its key (partial aggregation first, so a key held by a third of the
rows collapses map-side), and the orphan checks are anti-joins against the
parent.  Checks that appear together in a suite reuse the same sub-plans, so
Spark computes each shuffle once.

Several measures look alike but differ on dirty data, and are kept apart:

* ``duplicate_keys`` counts key *values* carried by two or more rows (all
  nulls together are one value);
* ``surplus_rows`` counts *extra occurrences* of non-null keys;
* ``duplicated_rows`` counts *every row* whose trimmed key text is shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra import contract
from cadastra.contract import Relation
from cadastra.functions.literal import literal_frame
from cadastra.sources.tables import Model

OK, FAIL = "OK", "FAIL"


def status(ok: Column) -> Column:
    return F.when(ok, F.lit(OK)).otherwise(F.lit(FAIL))


def table_or_empty(model: Model, table: str) -> DataFrame:
    """The table, or an empty frame with the contract schema if it is missing."""
    frame = model.get(table)
    if frame is None:
        frame = literal_frame(model.spark, [], contract.SCHEMAS[table])
    return frame


def _ordered_union(frames: Sequence[DataFrame]) -> DataFrame:
    """Union small result frames, keeping their order in an ``_ord`` column."""
    tagged = [f.withColumn("_ord", F.lit(i)) for i, f in enumerate(frames)]
    out = tagged[0]
    for frame in tagged[1:]:
        out = out.unionByName(frame)
    return out


def _finish(frame: DataFrame) -> DataFrame:
    return frame.orderBy("_ord").drop("_ord")


def _is_text(frame: DataFrame, column: str) -> bool:
    return isinstance(frame.schema[column].dataType, T.StringType)


def _trimmed(column: Column) -> Column:
    """Text of ``column`` without edge white space of any Unicode kind."""
    return F.regexp_replace(column.cast("string"), r"(?U)^\s+|\s+$",
                            "")


# --------------------------------------------------------------------------
# Primary-key measures


_STATS_COLUMNS = ("table_name", "rows", "null_keys", "empty_keys",
                  "duplicate_keys", "null_values", "surplus_rows",
                  "duplicated_rows", "repeated_key")


def blank_key(frame: DataFrame, name: str) -> Column:
    """Whether the key is null or, for a text key, blank."""
    key = F.col(name)
    if _is_text(frame, name):
        return key.isNull() | (_trimmed(key) == F.lit(""))
    return key.isNull()


def _key_measures(model: Model, table: str) -> DataFrame:
    """One row of key measures for one table.

    Rows are first counted per exact key, in the key's own type.  Text keys
    that differ only by edge white space are then brought together; other
    keys have no such variants and skip that step.
    """
    frame = table_or_empty(model, table)
    name = contract.PRIMARY_KEYS[table]
    n, null_key = F.col("_n"), F.col("_k").isNull()
    groups = (frame.select(F.col(name).alias("_k")).groupBy("_k")
              .agg(F.count(F.lit(1)).alias("_n")))
    if _is_text(frame, name):
        groups = groups.groupBy(
            F.coalesce(_trimmed(F.col("_k")), F.lit("")).alias("_x"))
        blank = F.col("_x") == F.lit("")
    else:
        blank = F.col("_nulls") > 0
    measures = [F.sum(n).alias("_m"), F.count(F.lit(1)).alias("_values"),
                F.sum(F.when(null_key, n).otherwise(0)).alias("_nulls"),
                F.count_if(null_key).alias("_null_values"),
                F.count_if(n > 1).alias("_dup_values")]
    if _is_text(frame, name):
        groups = groups.agg(*measures)
    else:
        groups = groups.select(
            n.alias("_m"), F.lit(1).alias("_values"),
            F.when(null_key, n).otherwise(0).alias("_nulls"),
            null_key.cast("int").alias("_null_values"),
            (n > 1).cast("int").alias("_dup_values"))

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    m = F.col("_m")
    return groups.agg(
        total("_m").alias("rows"),
        total("_nulls").alias("null_keys"),
        total(F.when(blank, m)).alias("empty_keys"),
        total("_dup_values").alias("duplicate_keys"),
        total("_nulls").alias("null_values"),
        (total("_m") - total("_nulls") - total("_values")
         + total("_null_values")).alias("surplus_rows"),
        total(F.when(m > 1, m)).alias("duplicated_rows"),
        (total("_m") - total("_values")).alias("repeated_key"),
    ).withColumn("table_name", F.lit(table)).select(*_STATS_COLUMNS)


def all_key_stats(model: Model, tables: Sequence[str] = contract.TABLES,
                  ordered: bool = True) -> DataFrame:
    """One row of key measures per table, in model order.

    Columns: ``table_name``, ``rows``, ``null_keys`` (null only),
    ``empty_keys`` (null, or blank text), ``duplicate_keys``,
    ``null_values``, ``surplus_rows``, ``duplicated_rows`` and
    ``repeated_key`` (rows minus distinct values, null counting as a value).

    Keys are counted within each task before they are shuffled, so a key held
    by a third of the rows collapses map-side.  Callers that pick rows by
    table pass ``ordered=False`` and skip the final sort.
    """
    out = _ordered_union([_key_measures(model, t) for t in tables])
    return _finish(out) if ordered else out.drop("_ord")


def key_stats(model: Model, table: str) -> DataFrame:
    """Key measures of one table (see :func:`all_key_stats`)."""
    return all_key_stats(model, (table,), ordered=False)


def check_row_counts(model: Model,
                     expected: dict[str, int] | None = None) -> DataFrame:
    """Each table's row count against its expected count; a missing table
    counts 0 rows and fails."""
    expected = {**contract.EXPECTED_ROWS, **(expected or {})}
    frames = []
    for table in contract.TABLES:
        present = model.get(table) is not None
        frame = table_or_empty(model, table)
        frames.append(frame.agg(F.count(F.lit(1)).alias("actual")).select(
            F.lit(table).alias("table_name"),
            F.lit(expected[table]).cast("bigint").alias("expected"),
            F.col("actual").cast("bigint").alias("actual"),
            status(F.lit(present) & (F.col("actual") == F.lit(expected[table])))
            .alias("status")))
    return _finish(_ordered_union(frames))


def check_null_keys(model: Model) -> DataFrame:
    """Rows whose primary key is null or, for a text key, blank.

    Only counts leave the tasks; no key is shuffled.
    """
    frames = []
    for table in contract.TABLES:
        frame = table_or_empty(model, table)
        blank = blank_key(frame, contract.PRIMARY_KEYS[table])
        frames.append(frame.agg(F.count_if(blank).cast("bigint").alias("null_keys"))
                      .select(F.lit(table).alias("table_name"), "null_keys",
                              status(F.col("null_keys") == 0).alias("statut")))
    return _finish(_ordered_union(frames))


def check_duplicate_key_values(model: Model) -> DataFrame:
    """Key values carried by two or more rows, all nulls being one value."""
    return all_key_stats(model).select(
        "table_name", "duplicate_keys",
        status(F.col("duplicate_keys") == 0).alias("statut"))


def check_surplus_key_rows(model: Model) -> DataFrame:
    """Null keys and extra occurrences of non-null keys."""
    return all_key_stats(model).select(
        "table_name", F.col("null_values").alias("valeurs_nulles"),
        F.col("surplus_rows").alias("lignes_dupliquees"),
        status((F.col("null_values") == 0) & (F.col("surplus_rows") == 0))
        .alias("statut"))


def check_duplicated_key_rows(model: Model) -> DataFrame:
    """Every row whose trimmed key text is shared with another row."""
    return all_key_stats(model).select(
        "table_name", "duplicated_rows",
        status(F.col("duplicated_rows") == 0).alias("status"))


def key_checks_combined(model: Model) -> DataFrame:
    """The four key measures of every table in one result."""
    return all_key_stats(model).select(
        "table_name", "null_keys", "duplicate_keys", "surplus_rows",
        "duplicated_rows")


def approx_distinct_keys(model: Model, precision: int = 15) -> DataFrame:
    """Exact row count and an estimate of the distinct non-null keys.

    Each task reduces its rows to one HyperLogLog sketch per table, so no key
    is shuffled; the relative error stays well within 2%.
    """
    parts = []
    for place, table in enumerate(contract.TABLES):
        key = F.col(contract.PRIMARY_KEYS[table])
        parts.append(table_or_empty(model, table).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(precision))),
                       F.lit(0)).cast("double").alias("distinct_keys"))
            .select(F.lit(table).alias("table_name"), "rows", "distinct_keys",
                    F.lit(place).alias("_place")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.orderBy("_place").drop("_place")


# --------------------------------------------------------------------------
# Orphans


def _parent(model: Model, rel: Relation, column: Column) -> DataFrame:
    return table_or_empty(model, rel.parent).select(column.alias("_p"))


def orphan_measures(model: Model, rel: Relation, strict: bool = False
                    ) -> DataFrame:
    """One row of orphan measures for one relation.

    Columns: ``orphan_rows`` and ``orphan_values`` (distinct non-null,
    non-empty orphan values).  The anti-join runs first (map-side against a
    broadcast dimension), so only orphan rows are aggregated.

    Default: a non-null value equal to no parent value is an orphan, and so
    is a null unless the relation is optional.  Strict: values compare after
    trimming and a null or blank value is always an orphan.
    """
    child = table_or_empty(model, rel.child)
    if strict:
        value = _trimmed(F.col(rel.child_column))
        value = F.when(value == F.lit(""), F.lit(None)).otherwise(value)
        parent = _parent(model, rel, _trimmed(F.col(rel.parent_column)))
    else:
        value = F.col(rel.child_column)
        parent = _parent(model, rel, F.col(rel.parent_column))
    text = _is_text(child, rel.child_column)
    anti = (child.select(value.alias("_c"))
            .join(parent, F.col("_c") == F.col("_p"), "left_anti"))
    per_value = anti.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
    c, n = F.col("_c"), F.col("_n")
    counted_value = (c.isNotNull() & (c != F.lit(""))) if text else c.isNotNull()
    nulls_count = not (rel.optional and not strict)
    rows = F.sum(F.when(c.isNotNull() | F.lit(nulls_count), n))
    return per_value.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(counted_value).cast("bigint").alias("orphan_values"))


def orphan_rows(model: Model, rel: Relation, strict: bool = False) -> DataFrame:
    """Count of child rows without a parent for one relation (one row)."""
    return orphan_measures(model, rel, strict).select("orphan_rows")


def orphan_values(model: Model, rel: Relation) -> DataFrame:
    """Distinct non-null, non-empty child values without a parent (one row)."""
    return orphan_measures(model, rel).select("orphan_values")


def check_orphan_rows(model: Model, strict: bool = False) -> DataFrame:
    frames = [orphan_rows(model, rel, strict).select(
        F.lit(rel.name).alias("check_name"), "orphan_rows",
        status(F.col("orphan_rows") == 0).alias("statut"))
        for rel in contract.RELATIONS]
    return _finish(_ordered_union(frames))


def check_orphan_values(model: Model) -> DataFrame:
    frames = [orphan_values(model, rel).select(
        F.lit(rel.name).alias("check_name"), "orphan_values")
        for rel in contract.RELATIONS]
    return _finish(_ordered_union(frames))


def orphan_checks_combined(model: Model) -> DataFrame:
    """Orphan rows (default mode) and orphan values per relation, both from
    one anti-join per relation."""
    frames = [orphan_measures(model, rel).select(
        F.lit(rel.name).alias("check_name"), "orphan_rows", "orphan_values")
        for rel in contract.RELATIONS]
    return _finish(_ordered_union(frames))


# --------------------------------------------------------------------------
# Dates, types, columns, privacy, contract


def check_date_range(model: Model, first=contract.FIRST_SALE_DATE,
                     last=contract.LAST_SALE_DATE) -> DataFrame:
    """Every sale date present, and first and last dates equal the bounds."""
    import datetime as _dt
    first = _dt.date.fromisoformat(str(first))
    last = _dt.date.fromisoformat(str(last))
    d = F.col("date_mutation")
    agg = table_or_empty(model, "vente").agg(
        F.min(d).alias("premiere_date"), F.max(d).alias("derniere_date"),
        F.count(F.lit(1)).cast("bigint").alias("nombre_ventes"),
        F.count_if(d.isNull()).cast("bigint").alias("dates_invalides"))
    fmt = "dd/MM/yyyy"
    bounds_ok = (F.coalesce(F.col("premiere_date") == F.lit(first), F.lit(False))
                 & F.coalesce(F.col("derniere_date") == F.lit(last),
                              F.lit(False)))
    return agg.select(
        "premiere_date", "derniere_date", "nombre_ventes", "dates_invalides",
        F.concat(F.date_format("premiere_date", fmt), F.lit(" au "),
                 F.date_format("derniere_date", fmt)).alias("periode"),
        status((F.col("dates_invalides") == 0) & bounds_ok).alias("statut"),
        (F.col("dates_invalides")
         + F.when(F.coalesce(F.col("premiere_date") == F.lit(first),
                             F.lit(False)), 0).otherwise(1)
         + F.when(F.coalesce(F.col("derniere_date") == F.lit(last),
                             F.lit(False)), 0).otherwise(1))
        .cast("bigint").alias("_measure"))


def check_date_range_result(model: Model, **kwargs) -> DataFrame:
    return check_date_range(model, **kwargs).drop("_measure")


def check_type_domain(model: Model,
                      expected: dict[int, str] | None = None) -> DataFrame:
    """Type codes of ``bien`` are exactly the expected ones, and the type
    table holds exactly the expected labels.

    Both tables feed one aggregation (a union tagged by source), so the
    result needs no join.
    """
    expected = dict(contract.EXPECTED_TYPES if expected is None else expected)
    (house_code, house), (flat_code, flat) = sorted(expected.items())
    codes = list(expected)
    bien = table_or_empty(model, "bien").select(
        F.lit(True).alias("_bien"), F.col("code_type_local").alias("_code"),
        F.lit(None).cast("string").alias("_label"))
    types = table_or_empty(model, "type_local").select(
        F.lit(False).alias("_bien"), F.col("code_type_local").alias("_code"),
        F.col("libelle_type_local").alias("_label"))
    is_bien, code, label = F.col("_bien"), F.col("_code"), F.col("_label")
    agg = bien.unionByName(types).agg(
        F.count_distinct(F.when(is_bien, code)).cast("bigint")
        .alias("nombre_types"),
        F.count_if(is_bien & (code == house_code)).cast("bigint")
        .alias("lignes_maison"),
        F.count_if(is_bien & (code == flat_code)).cast("bigint")
        .alias("lignes_appartement"),
        F.count_if(is_bien & (code.isNull() | ~code.isin(codes)))
        .cast("bigint").alias("types_inattendus"),
        F.count_if(~is_bien).alias("_type_rows"),
        F.count_if(~is_bien & (code == house_code) & (label == house))
        .alias("_house_rows"),
        F.count_if(~is_bien & (code == flat_code) & (label == flat))
        .alias("_flat_rows"))
    ok = ((F.col("types_inattendus") == 0) & (F.col("lignes_maison") > 0)
          & (F.col("lignes_appartement") > 0) & (F.col("_type_rows") == 2)
          & (F.col("_house_rows") == 1) & (F.col("_flat_rows") == 1))
    return agg.select("nombre_types", "lignes_maison", "lignes_appartement",
                      "types_inattendus", status(ok).alias("statut"))


def column_rules(frame: DataFrame, table: str) -> list[tuple[str, str, Column]]:
    """The declared rules for the columns of ``table`` that ``frame`` has: column,
    rule and the condition under which a row breaks it (null for none)."""
    rules = []
    for field in frame.schema.fields:
        name, col = field.name, F.col(field.name)
        if name in contract.NOT_NULL.get(table, ()):
            rules.append((name, "not_null", col.isNull()))
        if (name in contract.MAX_LENGTH
                and isinstance(field.dataType, T.StringType)):
            rules.append((name, "max_length",
                          F.char_length(col) > contract.MAX_LENGTH[name]))
        if isinstance(field.dataType, T.LongType):
            rules.append((name, "non_negative", col < 0))
    return rules


def check_column_rules(model: Model) -> DataFrame:
    """Rows breaking the declared not-null, length and non-negative rules.

    One aggregation per table counts every rule at once; the counts are then
    turned into rows, zero counts included.
    """
    frames = []
    for table in contract.TABLES:
        frame = model.inferred(table)
        if frame is None:
            continue
        rules = column_rules(frame, table)
        if not rules:
            continue
        counts = frame.agg(*[F.count_if(cond).alias(f"_r{i}")
                             for i, (_, _, cond) in enumerate(rules)])
        rows = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                  F.lit(rule).alias("rule"),
                                  F.col(f"_r{i}").cast("bigint")
                                  .alias("violations"))
                         for i, (name, rule, _) in enumerate(rules)])
        frames.append(counts.select(F.lit(table).alias("table_name"),
                                    F.inline(rows)))
    out = _ordered_union(frames)
    return _finish(out.select(
        "_ord", "table_name", "column_name", "rule", "violations",
        status(F.col("violations") == 0).alias("status")))


def sensitive_columns(spark: SparkSession, frames: dict[str, DataFrame | None],
                      patterns: Sequence[str] = contract.SENSITIVE_PATTERNS
                      ) -> DataFrame:
    """Columns whose lower-cased name contains any pattern; values unread."""
    names = [(table, column) for table, frame in frames.items()
             if frame is not None for column in frame.columns]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType())])
    listing = literal_frame(spark, names, schema)
    hit = F.lit(False)
    for pattern in patterns:
        hit = hit | F.lower(F.col("column_name")).contains(pattern.lower())
    return listing.where(hit).orderBy("table_name", "column_name")


def check_sensitive_columns(model: Model, extra: dict[str, DataFrame] | None = None,
                            patterns: Sequence[str] = contract.SENSITIVE_PATTERNS
                            ) -> DataFrame:
    frames: dict[str, DataFrame | None] = dict(model.inferred_frames())
    frames.update(extra or {})
    return sensitive_columns(model.spark, frames, patterns)


def _type_matches(frame: DataFrame | None, table: str, column: str) -> bool:
    if frame is None or column not in frame.columns:
        return False
    declared = contract.SCHEMAS[table][column].dataType
    return frame.schema[column].dataType == declared


def check_model_contract(model: Model) -> DataFrame:
    """The thirteen key constraints of the contract and whether each holds.

    A primary key holds when its column exists with the declared type and
    no key is null or repeated; a foreign key holds when no row is an orphan
    in the default sense.  The primary keys of all tables come from one pass
    of the key measures.
    """
    order = []
    for table in contract.TABLES:
        order.append((table, contract.PRIMARY_KEYS[table], "PRIMARY KEY"))
        order += [(table, rel.child_column, "FOREIGN KEY")
                  for rel in contract.RELATIONS if rel.child == table]
    position = {item: i for i, item in enumerate(order)}
    typed = F.create_map(*[x for t in contract.TABLES for x in (
        F.lit(t), F.lit(_type_matches(model.inferred(t), t,
                                      contract.PRIMARY_KEYS[t])))])
    pk_order = F.create_map(*[x for t in contract.TABLES for x in (
        F.lit(t), F.lit(position[(t, contract.PRIMARY_KEYS[t], "PRIMARY KEY")]))])
    pk_column = F.create_map(*[x for t in contract.TABLES for x in (
        F.lit(t), F.lit(contract.PRIMARY_KEYS[t]))])
    name = F.col("table_name")
    parts = [all_key_stats(model, ordered=False).select(
        "table_name", F.element_at(pk_column, name).alias("column_name"),
        F.lit("PRIMARY KEY").alias("constraint_type"),
        F.lit(None).cast("string").alias("referenced_table"),
        (F.element_at(typed, name) & (F.col("null_keys") == 0)
         & (F.col("surplus_rows") == 0)).alias("holds"),
        F.element_at(pk_order, name).alias("_ord"))]
    for rel in contract.RELATIONS:
        fk_typed = (_type_matches(model.inferred(rel.child), rel.child,
                                  rel.child_column)
                    and model.get(rel.parent) is not None)
        parts.append(orphan_rows(model, rel).select(
            F.lit(rel.child).alias("table_name"),
            F.lit(rel.child_column).alias("column_name"),
            F.lit("FOREIGN KEY").alias("constraint_type"),
            F.lit(rel.parent).alias("referenced_table"),
            (F.lit(fk_typed) & (F.col("orphan_rows") == 0)).alias("holds"),
            F.lit(position[(rel.child, rel.child_column, "FOREIGN KEY")])
            .alias("_ord")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return _finish(stacked)


def contract_summary(model: Model) -> DataFrame:
    """Tables present, contract columns present with their declared type,
    and primary and foreign keys that hold."""
    frames = model.inferred_frames()
    tables = sum(1 for f in frames.values() if f is not None)
    columns = sum(1 for t, f in frames.items()
                  for c in contract.COLUMNS[t] if _type_matches(f, t, c))
    held = check_model_contract(model).agg(
        F.count_if(F.col("holds") & (F.col("constraint_type")
                                     == "PRIMARY KEY")).alias("pk"),
        F.count_if(F.col("holds") & (F.col("constraint_type")
                                     == "FOREIGN KEY")).alias("fk"))
    rows = F.array(
        F.struct(F.lit("tables").alias("check_name"),
                 F.lit(tables).cast("bigint").alias("measure"),
                 F.lit(len(contract.TABLES)).cast("bigint").alias("expected")),
        F.struct(F.lit("columns").alias("check_name"),
                 F.lit(columns).cast("bigint").alias("measure"),
                 F.lit(sum(len(c) for c in contract.COLUMNS.values()))
                 .cast("bigint").alias("expected")),
        F.struct(F.lit("primary_keys").alias("check_name"),
                 F.col("pk").cast("bigint").alias("measure"),
                 F.lit(len(contract.PRIMARY_KEYS)).cast("bigint")
                 .alias("expected")),
        F.struct(F.lit("foreign_keys").alias("check_name"),
                 F.col("fk").cast("bigint").alias("measure"),
                 F.lit(len(contract.RELATIONS)).cast("bigint")
                 .alias("expected")))
    return held.select(F.inline(rows))
