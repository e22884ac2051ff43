"""Whole jobs and named queries. Each query takes ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw input tables as Parquet
(``trades.parquet``, ``log_lines.parquet``, ``api_responses.parquet``,
``version_lookups.parquet``, ``erasure_requests.parquet``). Jobs that publish
tables write them under the session's warehouse folder.
"""

from __future__ import annotations

from pathlib import Path


def table_path(source_dir: str, name: str) -> str:
    """Path of raw input table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def reference_sql(package_file: str, name: str) -> str:
    """Text of the reference SQL ``name.sql`` stored beside a plan module."""
    return (Path(package_file).parent / f"{name}.sql").read_text()
