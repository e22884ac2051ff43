"""Streaming telemetry jobs over the folder holding the delivered log lines.

The source is a file stream of ``log_lines*.parquet`` in ``source_dir``;
checkpoints live under the session's checkpoint folder, so running a job
again only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import streaming
from tessera.operators import telemetry as tm
from tessera.plans.telemetry.specs import BRONZE, HISTORY, SILVER
from tessera.session import checkpoint_root, lake_root, use_utc
from tessera.sources import tables

LINE_FILES = "log_lines*.parquet"


def _paths(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    lake = lake_root(spark, source_dir)
    digest = lake.rsplit("/", 1)[-1]
    return f"{lake}/streams/{job}", f"{checkpoint_root(spark)}/tessera/{digest}/{job}"


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    target, checkpoint = _paths(spark, source_dir, "bronze")
    streaming.stream_bronze(streaming.parquet_line_stream(spark, source_dir, LINE_FILES), target, checkpoint)
    return tables.read_table(spark, BRONZE, target).select(*tm.BRONZE_COLUMNS)


def stream_silver_events(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    target, checkpoint = _paths(spark, source_dir, "silver")
    streaming.stream_silver(spark, streaming.parquet_line_stream(spark, source_dir, LINE_FILES), target, checkpoint)
    return tables.read_table(spark, SILVER, target).select(*tm.SILVER_COLUMNS)


def stream_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    base, checkpoint = _paths(spark, source_dir, "version_history")
    streaming.stream_version_history(spark, streaming.parquet_line_stream(spark, source_dir, LINE_FILES),
                                     f"{base}/silver", f"{base}/history", checkpoint)
    return tables.read_table(spark, HISTORY, f"{base}/history").select("user_id", "history")
