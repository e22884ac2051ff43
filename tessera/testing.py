"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables.

Used by the test-suite: a query and an independent SQL statement of what it
returns must give the same multiset of rows. Values are normalised first:
timestamps to naive UTC, arrays and structs to tuples, floats rounded.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

RAW_TABLES = ("trades", "log_lines", "version_lookups", "erasure_requests", "api_responses")


def duckdb_connection(source_dir: str, names: Iterable[str] = RAW_TABLES):
    """A DuckDB connection with each table of ``source_dir`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row) -> tuple:
    return tuple((x is None, repr(x)) for x in row)


def normalized_rows(rows: Iterable[Sequence], digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return normalized_rows(df.collect(), digits)


def duckdb_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized_rows(cur.fetchall(), digits)


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """A short description of how two normalised row lists differ ('' when equal)."""
    if left == right:
        return ""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return (f"rows {len(left)} vs {len(right)}; only in spark: {only_l}; only in sql: {only_r}")


def compare_with_sql(df: DataFrame, con, sql: str, digits: int = 6) -> str:
    """'' when the Spark frame and the SQL give the same columns and rows, else a message."""
    cols, expected = duckdb_rows(con, sql, digits)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    return diff_rows(spark_rows(df, digits), expected)
