"""Adding further sales to a loaded model, each delivery wholly or not at all.

A delivery is either a prepared model of its own (:func:`append_extract`) or lines
of the raw sale extract (:func:`load_delivery`).  Its properties and sales are
numbered past the largest id already loaded, and dimension rows whose key is loaded
are left out.  The new rows are checked against the loaded keys, then become visible
in all tables together as one snapshot.  Every delivery is known by a fingerprint of
its rows: one that is sent again, or repeated after a stop, adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra import contract
from cadastra.functions.literal import literal_frame
from cadastra.operators import normalise as N
from cadastra.operators import quality as Q
from cadastra.plans.validation import ValidationError
from cadastra.session import staged
from cadastra.sources import raw as R
from cadastra.sources import snapshots
from cadastra.sources.snapshots import conform
from cadastra.sources.tables import Model


#: Two hashes of a whole row.
HASHES = ("_row_hash", "_row_hash_2")


def with_hashes(frame: DataFrame, *columns: str) -> DataFrame:
    """The given columns of ``frame`` and the hashes of its whole rows."""
    line = F.to_json(F.struct(*sorted(frame.columns)), {"ignoreNullFields": "false"})
    return frame.select(*columns, line.alias("_line")).select(
        *columns, F.xxhash64("_line").alias(HASHES[0]), F.xxhash64(F.md5("_line")).alias(HASHES[1]))


def fingerprint(*hashed: DataFrame) -> str:
    """A name for the rows of tables (see :func:`with_hashes`), whatever their order
    and partitioning."""
    names = []
    for frame in hashed:
        sums = frame.agg(F.count(HASHES[0]), *[F.sum(F.col(h).cast("decimal(38,0)")) for h in HASHES])
        names.append("/".join(str(x or 0) for x in sums.first()))
    return " ".join(names)


def is_loaded(spark: SparkSession, root: str, delivery: str) -> bool:
    """Whether a snapshot below ``root`` already holds this delivery."""
    listed = snapshots.entries(spark, root)
    return listed is not None and bool(
        listed.where(F.col("delivery") == F.lit(delivery)).limit(1).count())


def last_loaded_id(loaded: Model) -> int:
    """The largest property or sale id in use, 0 for an empty model."""
    listed = snapshots.entries(loaded.spark, loaded.base_dir)
    if listed is not None:
        top = listed.agg(F.max("last_id").alias("_top"))
    else:
        top = (loaded["bien"].select(F.col("id_bien").alias("_id"))
               .unionByName(loaded["vente"].select(F.greatest("id_vente", "id_bien").alias("_id")))
               .agg(F.max("_id").alias("_top")))
    return int(top.first()["_top"] or 0)


def rows_to_append(loaded: Model, extract: Model, offset: int
                   ) -> dict[str, DataFrame]:
    """The rows of ``extract`` to append to ``loaded``, ids shifted by
    ``offset``."""
    out = {}
    for table in contract.DIMENSIONS:
        key = contract.PRIMARY_KEYS[table]
        known = loaded[table].select(key).distinct()
        out[table] = extract[table].join(known, key, "left_anti")
    out["bien"] = extract["bien"].withColumn(
        "id_bien", F.col("id_bien") + F.lit(offset))
    out["vente"] = (extract["vente"]
                    .withColumn("id_vente", F.col("id_vente") + F.lit(offset))
                    .withColumn("id_bien", F.col("id_bien") + F.lit(offset)))
    return {t: conform(out[t], t) for t in contract.TABLES}


def check_append(loaded: Model, appended: Mapping[str, DataFrame], offset: int
                 ) -> DataFrame:
    """Violations of the appended rows: empty or repeated keys among them,
    keys already loaded, and child values that resolve to no loaded or
    appended parent.

    Every loaded property and sale id is at most ``offset`` and every new one
    must lie above it, so the loaded facts are not read again.
    """
    new = Model.from_frames(loaded.spark, appended)
    stats = Q.all_key_stats(new, list(appended), ordered=False)
    parts = [stats.select(F.lit("empty_key").alias("rule"), "table_name",
                          F.col("empty_keys").alias("violations")),
             stats.select(F.lit("repeated_key"), "table_name", "repeated_key")]
    for table, rows in appended.items():
        key = contract.PRIMARY_KEYS[table]
        if table in contract.FACTS:
            clash = rows.where(F.col(key) <= offset)
        else:
            clash = rows.join(loaded[table].select(key), key, "left_semi")
        parts.append(clash.agg(F.count(F.lit(1))).select(
            F.lit("key_already_loaded"), F.lit(table), F.col("count(1)")))
    for rel in contract.RELATIONS:
        if rel.child not in appended:
            continue
        child = appended[rel.child].select(
            F.col(rel.child_column).alias("_c")).where(F.col("_c").isNotNull())
        known = [appended[rel.parent]] if rel.parent in appended else []
        if rel.parent not in contract.FACTS:
            known.append(loaded[rel.parent])
        parent = known[0].select(F.col(rel.parent_column).alias("_p"))
        for more in known[1:]:
            parent = parent.unionByName(more.select(F.col(rel.parent_column).alias("_p")))
        orphans = child.distinct().join(parent, F.col("_c") == F.col("_p"),
                                        "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1))).select(
            F.lit("orphan_values"), F.lit(rel.child), F.col("count(1)")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.union(part.toDF(*stacked.columns))
    return stacked.where(F.col("violations") > 0)


def _append(loaded: Model, appended: Mapping[str, DataFrame], offset: int, delivery: str
            ) -> DataFrame:
    """Check and commit new rows; the report of the delivery."""
    problems = check_append(loaded, appended, offset).limit(1).collect()
    if problems:
        first = problems[0]
        raise ValidationError(f"{first['rule']} in {first['table_name']}: "
                              f"{first['violations']} violation(s)")
    before = _listed_rows(loaded.spark, loaded.base_dir)
    snapshots.commit(loaded.spark, loaded.base_dir, added=appended, delivery=delivery)
    return _report(loaded.spark, loaded.base_dir, before, delivery)


def _listed_rows(spark: SparkSession, root: str) -> dict[str, int]:
    rows = snapshots.entries(spark, root).groupBy("table_name").agg(F.sum("row_count").alias("n"))
    return {r["table_name"]: r["n"] for r in rows.collect()}


def _report(spark: SparkSession, root: str, before: Mapping[str, int], delivery: str | None
            ) -> DataFrame:
    after = _listed_rows(spark, root)
    added = {} if delivery is None else {
        r["table_name"]: r["row_count"] for r in
        snapshots.entries(spark, root).where(F.col("delivery") == F.lit(delivery)).collect()}
    rows = [(t, before.get(t, 0), added.get(t, 0), after.get(t, 0),
             Q.OK if after.get(t, 0) == before.get(t, 0) + added.get(t, 0) else Q.FAIL)
            for t in contract.TABLES]
    return literal_frame(spark, rows, T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("status", T.StringType())]))


def _snapshot_of(spark: SparkSession, root: str) -> Model:
    """The model below ``root``, whose tables are put into a snapshot if they
    are in none yet."""
    if snapshots.latest(spark, root) is None:
        snapshots.commit(spark, root)
    return Model(spark, root, file_names={})


def append_extract(spark: SparkSession, root: str, extract: Model) -> DataFrame:
    """Append the prepared model ``extract`` to the model below ``root``.

    Raises :class:`ValidationError` before any write when the appended rows
    break a key or a relation.  Returns per table ``rows_before``,
    ``rows_appended``, ``rows_after`` and a reconciliation status; an extract
    that is loaded already appends no rows.
    """
    loaded = _snapshot_of(spark, root)
    delivery = fingerprint(with_hashes(extract["bien"]), with_hashes(extract["vente"]))
    if is_loaded(spark, root, delivery):
        return _report(spark, root, _listed_rows(spark, root), None)
    offset = last_loaded_id(loaded)
    appended = {t: staged(f, f"append-{t}")
                for t, f in rows_to_append(loaded, extract, offset).items()}
    return _append(loaded, appended, offset, delivery)


def start_model(spark: SparkSession, root: str, geography: DataFrame, population: DataFrame
                ) -> None:
    """Put the geography and the populations below ``root``, without any sale."""
    commune = staged(N.dim_commune(geography), "commune")
    tables = {"region": N.dim_region(geography), "departement": N.dim_departement(geography),
              "commune": commune, "population_commune": N.dim_population(population, commune)}
    empty = {t: literal_frame(spark, [], contract.SCHEMAS[t])
             for t in contract.TABLES if t not in tables}
    snapshots.commit(spark, root, {**tables, **empty})


def load_delivery(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Load raw sale lines into the model below ``root``.

    Lines of unknown communes are left out.  The others become one property and one
    sale each, numbered in ``source_row`` order after those already loaded, also
    when lines are alike.  Property types that the model lacks are added under the
    label that this delivery gives them.  Returns the report of
    :func:`append_extract`; all deliveries so far are in ``snapshots.row_counts``.
    """
    loaded = _snapshot_of(spark, root)
    R.require_columns(lines, R.REQUIRED["dvf"], "dvf")
    # The extract is read once, however many steps follow.
    lines = staged(with_hashes(R.drop_empty_rows(lines), R.ROW, *R.REQUIRED["dvf"]), "received")
    delivery = fingerprint(lines)
    if is_loaded(spark, root, delivery):
        return _report(spark, root, _listed_rows(spark, root), None)
    offset = last_loaded_id(loaded)
    kept = N.clean_sale_lines(N.kept_sales(R.buyer_free_sales(lines), loaded["commune"]))
    numbered = staged(N.number_rows(kept).withColumn(
        "id_vente", F.col("id_vente") + F.lit(offset)), "delivery")
    types = N.dim_property_type(numbered).join(
        loaded["type_local"], "code_type_local", "left_anti")
    appended = {"type_local": types, "bien": N.fact_property(numbered), "vente": N.fact_sale(numbered)}
    return _append(loaded, {t: conform(f, t) for t, f in appended.items()}, offset, delivery)
