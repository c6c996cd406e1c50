"""Bringing the loaded geography up to date with a new extract.

Communes are compared first, then departments, then regions, so that a loaded parent
is dropped only if nothing that is still there after the refresh refers to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import normalise as N
from cadastra.session import new_work_path, staged
from cadastra.sources import raw as R
from cadastra.sources import snapshots
from cadastra.sources.snapshots import conform
from cadastra.sources.tables import Model

REFRESHED = ("region", "departement", "commune")


def _referred(keys: DataFrame, key: str, table: str, children: dict[str, DataFrame]) -> DataFrame:
    """The ``keys`` of ``table`` that a child row refers to.

    Child rows are first cut down to these few keys, then made distinct.
    """
    found = None
    for rel in contract.RELATIONS:
        if rel.parent == table:
            own = children[rel.child].select(F.col(rel.child_column).alias(key)).join(
                keys, key, "left_semi").distinct()
            found = own if found is None else found.unionByName(own)
    return found.distinct()


def _compared(loaded: DataFrame, fresh: DataFrame, table: str, children: dict[str, DataFrame]
              ) -> tuple[DataFrame, DataFrame]:
    """The refreshed table and the keys that differ, each with its change."""
    key = contract.PRIMARY_KEYS[table]
    others = [c for c in contract.COLUMNS[table] if c != key]
    only = staged(loaded.join(fresh, key, "left_anti"), f"only-{table}")
    kept = staged(_referred(only.select(key).distinct(), key, table, children), f"kept-{table}")
    both = loaded.select(key, F.struct(*others).alias("old")).join(
        fresh.select(key, F.struct(*others).alias("new")), key)
    changes = [("added", fresh.join(loaded, key, "left_anti")),
               ("changed", both.where(~F.col("old").eqNullSafe(F.col("new")))),
               ("kept", kept), ("removed", only.join(kept, key, "left_anti"))]
    listed = None
    for change, rows in changes:
        rows = rows.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                           F.lit(change).alias("change")).distinct()
        listed = rows if listed is None else listed.unionByName(rows)
    return fresh.unionByName(only.join(kept, key, "left_semi").select(fresh.columns)), listed


def refresh_geography(model: Model, geography: DataFrame, root: str) -> DataFrame:
    """Replace regions, departments and communes by those of a new extract.

    Loaded rows that the extract lacks stay as long as a population, a property or
    a part of the refreshed geography refers to them.  The three tables become visible
    below ``root`` together; other tables there stay as they are.  Returns
    ``table_name``, ``key_value`` and ``change`` (``added``, ``changed``, ``kept`` or
    ``removed``) for every key that differs.  Repeated loaded rows count once.
    """
    new = {"region": N.dim_region(geography), "departement": N.dim_departement(geography),
           "commune": N.dim_commune(geography)}
    tables = {t: model[t] for t in ("population_commune", "bien")}
    changes = None
    for table in reversed(REFRESHED):
        fresh = staged(conform(new[table], table), f"new-{table}")
        loaded = staged(conform(model[table], table).distinct(), f"loaded-{table}")
        refreshed, listed = _compared(loaded, fresh, table, tables)
        tables[table] = staged(refreshed, f"refreshed-{table}")
        changes = listed if changes is None else listed.unionByName(changes)
    changes = staged(changes, "geography-changes")
    snapshots.commit(model.spark, root, {t: tables[t] for t in REFRESHED})
    return changes.orderBy("table_name", "key_value")


def refresh_geography_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the model tables from the raw geography; the keys that differ."""
    geography = R.read_text_table(spark, R.source_paths(data_dir)["geography"])
    R.require_columns(geography, R.REQUIRED["geography"], "geography")
    return refresh_geography(Model(spark, data_dir), R.drop_empty_rows(geography),
                             new_work_path(spark, "geography"))
