"""Run a reference SQL statement in DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def normalise(rows, ordered: bool):
    rows = [tuple(_norm(v) for v in row) for row in rows]
    if not ordered:
        rows = sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
    return rows


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = True):
    names, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert normalise(got, ordered) == normalise(expected, ordered), (
        f"spark {len(got)} rows vs duckdb {len(expected)} rows\n"
        f"spark: {got[:5]}\nduckdb: {expected[:5]}")
