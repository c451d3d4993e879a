"""Helpers to compare an analysis with its SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from shoplens.sources.schemas import SCHEMAS


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in an in-process DuckDB over the Parquet tables of ``table_dir``."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in SCHEMAS:
            path = os.path.join(table_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    """Rows with numbers rounded to 6 places, sorted NULL-safely, for multiset comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_rows, spark_cols, sql_rows, sql_cols) -> str | None:
    """None when both answers hold the same rows; otherwise a short description."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        return f"columns differ: {spark_cols} vs {sql_cols}"
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=str)[:3]}; "
            f"only in SQL: {sorted(sb - sa, key=str)[:3]}")
