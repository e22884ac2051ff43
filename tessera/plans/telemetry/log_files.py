"""Load tab-separated log files of hour folders into bronze, late ones included, and report each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs
from tessera.operators import telemetry as tm
from tessera.plans import file_loads
from tessera.plans.telemetry.specs import BRONZE
from tessera.session import use_utc


def read_log_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The lines of some files below ``root``: their file's name and six fields; an empty field is null.

    Fields have no quotes or escapes. A line with fewer fields lacks the last ones.
    """
    fields = F.split("value", "\t")
    return spark.read.text(paths).select(
        file_loads.source_file(file_loads.full_path(spark, root)).alias("file_path"),
        *[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(tm.TSV_SCHEMA.fieldNames())])


def load_log_files(spark: SparkSession, root: str, location: str, folders: Sequence[str] = ("",)) -> int:
    """Load the new and changed ``.tsv`` files below ``root`` into the bronze table at ``location``; returns their number.

    ``folders`` limits the search to some folders, such as those of the last hours.
    Hours that held files already keep their other files' lines, which are not read again.
    """
    use_utc(spark)
    name = F.col("file_name")
    return file_loads.load_new_files(
        spark, root, "*.tsv", BRONZE, location, lambda paths: tm.telemetry_bronze(read_log_files(spark, root, paths)),
        {"p_ingest_date_utc": logs.folder_date(name), "p_ingest_hour_utc": logs.folder_hour(name)}, folders)


def file_report(bronze: DataFrame) -> DataFrame:
    """One row per file in the bronze table: its hour, lines, unusable times and bodies, and first and last event."""
    time = F.col("event_timestamp_utc")
    return bronze.where("file_name is not null").groupBy("file_name", "p_ingest_date_utc", "p_ingest_hour_utc").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(time.isNull()).alias("bad_times"),
        F.count_if(~logs.is_complete_body(F.col("body_message"))).alias("bad_bodies"),
        F.min(time).alias("first_event_utc"), F.max(time).alias("last_event_utc"))
