"""Key maintenance: cascading key updates and restricted deletes.

Parquet tables have no row-level updates or declared actions, so both are
batch jobs that produce the new tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConflictError(ValueError):
    """A new key would collide with an existing, unmapped key."""


def _mapped(column: str, mapping: Mapping[str, str]):
    pairs = [x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.col(column)), F.col(column))


def cascade_key_update(parent: DataFrame, parent_column: str,
                       child: DataFrame, child_column: str,
                       mapping: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Replace old keys by new ones in the parent and in its child rows.

    The mapping (old to new, unique old keys) is a literal lookup compiled
    into the projection, so no join or shuffle is needed.  Fails before any
    change when a new key equals an existing key that is not itself mapped.
    Returns ``(new_parent, new_child)``; every other column, every orphan and
    every repeated row is kept.
    """
    news = [v for v in mapping.values()]
    olds = list(mapping)
    if len(set(news)) < len(news):
        raise KeyConflictError(f"two {parent_column} values map to the same new key")
    clashes = (parent.where(F.col(parent_column).isin(news)
                            & ~F.col(parent_column).isin(olds))
               .limit(1).count())
    if clashes:
        raise KeyConflictError(
            f"a new {parent_column} collides with an existing unmapped key")
    new_parent = parent.withColumn(parent_column,
                                   _mapped(parent_column, mapping))
    new_child = child.withColumn(child_column, _mapped(child_column, mapping))
    return new_parent.select(*parent.columns), new_child.select(*child.columns)


def blocking_children(requested: DataFrame, key: str,
                      children: Mapping[str, tuple[DataFrame, str]]
                      ) -> DataFrame:
    """Requested keys that still have child rows, with child row counts.

    ``children`` maps an output column (e.g. ``bien_rows``) to a child frame
    and its referring column.  Child rows are semi-joined to the requested
    keys and counted per key with partial aggregation, then the counts are
    stacked and folded by key; no join of child tables is needed.
    """
    keys = requested.select(key).distinct()
    names = list(children)
    parts = []
    for name, (frame, column) in children.items():
        counted = (frame.select(F.col(column).alias(key))
                   .join(keys, key, "left_semi")
                   .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(counted.select(key, *[
            (F.col("_n") if other == name else F.lit(0)).cast("bigint")
            .alias(other) for other in names]))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return (stacked.groupBy(key)
            .agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
            .orderBy(key))


def restrict_delete(parent: DataFrame, key: str, requested: DataFrame,
                    children: Mapping[str, tuple[DataFrame, str]]
                    ) -> tuple[DataFrame, DataFrame | None]:
    """Delete the requested parent rows only when none is still referred to.

    Returns ``(blocked, remaining)``: ``blocked`` lists requested keys with
    child rows; ``remaining`` is the parent without every requested row when
    nothing is blocked, else None (nothing is deleted).
    """
    blocked = blocking_children(requested, key, children)
    if blocked.limit(1).count():
        return blocked, None
    remaining = parent.join(
        requested.select(key).distinct(), key, "left_anti")
    return blocked, remaining.select(*parent.columns)
