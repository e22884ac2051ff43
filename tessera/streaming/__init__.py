"""Structured Streaming ingest of telemetry: bronze, silver and the version history.

Sources are file streams: every new file under a folder is read once, and
the checkpoint records which files were taken, so a restarted query resumes
without losing or repeating a file. Runs use ``trigger(availableNow=True)``:
process everything present, then stop.

Bronze is a plain append sink partitioned by the delivery hour. Silver and
gold need deduplication and merges, so they run through ``foreachBatch``
with the same partition-rewriting merges as the batch jobs; the stored
tables are the state, so nothing grows in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import telemetry as tm
from tessera.operators import versions as vs
from tessera.plans.telemetry import histories_from
from tessera.plans.telemetry.specs import BRONZE, SILVER
from tessera.sources import tables


def parquet_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        files_per_batch: int = 1) -> DataFrame:
    """Log lines (file_path and the six fields) from Parquet files arriving in ``folder``."""
    return (spark.readStream.schema(tm.LINE_SCHEMA).option("pathGlobFilter", pattern)
                 .option("maxFilesPerTrigger", files_per_batch).parquet(folder).select(*tm.LINE_COLUMNS))


def tsv_line_stream(spark: SparkSession, root: str, files_per_batch: int = 100) -> DataFrame:
    """Log lines from tab-separated files arriving anywhere under ``root`` (the YYYY/MM/DD/HH folders)."""
    raw = (spark.readStream.schema(tm.TSV_SCHEMA).option("sep", "\t").option("quote", "\u0000")
                .option("escape", "\u0000").option("recursiveFileLookup", True)
                .option("pathGlobFilter", "*.tsv").option("maxFilesPerTrigger", files_per_batch).csv(root))
    return raw.select(F.col("_metadata.file_path").alias("file_path"), *tm.TSV_SCHEMA.fieldNames())


def stream_bronze(line_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each new file's typed lines to bronze; late files land in their own folder's partition."""
    query = (tm.telemetry_bronze(line_stream).writeStream.format("parquet").outputMode("append")
                 .partitionBy(*BRONZE.partition_by).option("path", target)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
