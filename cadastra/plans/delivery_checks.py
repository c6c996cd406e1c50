"""Key and relation checks kept up to date as properties and sales are delivered.

How often each key and each reference has occurred so far is all that the checks
need to know.  A delivery is reduced to such counts; what it changes is worked out from
the earlier counts of the same values alone, and added to the measures.  Rows that were
delivered before are never read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.session import staged
from cadastra.sources import snapshots

RELATIONS = {rel.name: rel for rel in contract.RELATIONS if rel.child in contract.FACTS}
#: For each column that is counted, the checks it serves and whether as the parent's key.
SERVES: dict[tuple[str, str], list[tuple[str, bool]]] = {}
for _table in contract.FACTS:
    SERVES.setdefault((_table, contract.PRIMARY_KEYS[_table]), []).append((_table, False))
for _rel in RELATIONS.values():
    SERVES.setdefault((_rel.child, _rel.child_column), []).append((_rel.name, False))
    SERVES.setdefault((_rel.parent, _rel.parent_column), []).append((_rel.name, True))

VALUE = ["check", "missing", "value"]


def _counts(rows: Mapping[str, DataFrame]) -> DataFrame:
    """How often each value occurs, for every check and side that it serves."""
    counted = None
    for table, frame in rows.items():
        served = [F.struct(F.lit(check).alias("check"), F.lit(parent).alias("parent"),
                           F.col(column).isNull().alias("missing"),
                           F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value"))
                  for (own, column), checks in SERVES.items() if own == table for check, parent in checks]
        if served:
            part = frame.select(F.inline(F.array(*served)))
            counted = part if counted is None else counted.unionByName(part)
    return counted.groupBy("check", "parent", "missing", "value").agg(F.count(F.lit(1)).alias("n"))


def _measures(n: Column, parents: Column) -> dict[str, Column]:
    """What a value adds to each measure when ``n`` rows hold it and ``parents`` rows
    have it as their key."""
    is_key = F.col("check").isin(*contract.FACTS)
    missing, found = F.col("missing"), ~F.col("missing") & (parents > 0)
    optional = F.col("check").isin(*[name for name, rel in RELATIONS.items() if rel.optional])
    return {
        "row_count": F.when(is_key, n),
        "null_keys": F.when(is_key & missing, n),
        "duplicate_keys": F.when(is_key & (n > 1), 1),
        "surplus_rows": F.when(is_key & ~missing & (n > 0), n - 1),
        "duplicated_rows": F.when(is_key & (n > 1), n),
        "orphan_rows": F.when(~is_key & ~found & ~(missing & optional), n),
        "orphan_values": F.when(~is_key & ~found & (F.col("value") != "") & (n > 0), 1)}


def check_delivery(spark: SparkSession, root: str, delivery: int, rows: Mapping[str, DataFrame]) -> None:
    """Add the rows of a delivery, by table, to the checks kept below ``root``.

    Deliveries are numbered in order; one that is known already changes nothing, so
    a stopped run can be repeated.  Besides properties and sales a delivery may bring
    parents (communes and property types).
    """
    listed = snapshots.entries(spark, root)
    if listed is not None and listed.where(F.col("delivery") == str(delivery)).limit(1).count():
        return
    new = staged(_counts(rows), "delivered-values")
    side = F.when(F.col("parent"), F.lit("parents")).otherwise(F.lit("n"))
    both = new.select(*VALUE, side.alias("side"), "n", F.lit(0).alias("before"))
    earlier = (snapshots.folders(spark, root) or {}).get("counts")
    if earlier:
        known = spark.read.schema(new.schema).parquet(*earlier).join(
            new.select(*VALUE).distinct(), VALUE, "left_semi")
        both = both.unionByName(known.select(*VALUE, side.alias("side"), "n", F.col("n").alias("before")))

    def total(name: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == name, F.col(column))), F.lit(0))
    values = both.groupBy(*VALUE).agg(
        total("n", "n").alias("n"), total("parents", "n").alias("parents"),
        total("n", "before").alias("n_before"), total("parents", "before").alias("parents_before"))
    after = _measures(F.col("n"), F.col("parents"))
    before = _measures(F.col("n_before"), F.col("parents_before"))
    zero = F.lit(0)
    changes = values.groupBy("check").agg(*[
        F.sum(F.coalesce(after[m], zero) - F.coalesce(before[m], zero)).cast("long").alias(m) for m in after])
    # Checks without a change get a row too.
    every = spark.range(1).select(F.explode(F.array(*[
        F.lit(c) for c in (*contract.FACTS, *RELATIONS)])).alias("check"))
    measures = every.join(changes, "check", "left").select(
        F.lit(delivery).alias("delivery"), "check", *[F.coalesce(m, zero).cast("long").alias(m) for m in after])
    snapshots.commit(spark, root, added={"counts": new, "changes": measures}, delivery=str(delivery))


def delivery_measures(spark: SparkSession, root: str) -> DataFrame:
    """The checks as they stood after each delivery.

    Returns ``delivery``, ``check_name``, ``table_name`` (for orphans the relation)
    and ``measure``; each equals that of a full check over all rows up to then.
    """
    changes = spark.read.parquet(*snapshots.folders(spark, root)["changes"])
    names = list(_measures(F.lit(0), F.lit(0)))
    listed = changes.unpivot(["delivery", "check"], names, "check_name", "change").where(
        F.col("check_name").startswith("orphan") != F.col("check").isin(*contract.FACTS))
    so_far = Window.partitionBy("check", "check_name").orderBy("delivery")
    return listed.select("delivery", "check_name", F.col("check").alias("table_name"),
                         F.sum("change").over(so_far).alias("measure"))
