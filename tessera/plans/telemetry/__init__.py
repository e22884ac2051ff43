"""Telemetry jobs: hourly log lines -> bronze -> silver -> gold version history.

Each query takes ``(spark, source_dir)`` and reads ``log_lines.parquet``
(one row per delivered line with the file it came from) and, where named,
``erasure_requests.parquet``. Jobs write their tables under the session
warehouse (see ``tessera.session.lake_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logs
from tessera.operators import telemetry as tm
from tessera.operators import versions as vs
from tessera.plans import table_path
from tessera.plans.telemetry.specs import BRONZE, HISTORY, SILVER
from tessera.session import lake_root, materialize, run_id, store, use_utc
from tessera.sources import tables

UTC = dt.timezone.utc
# Default parameters of the scheduled runs.
HOUR = dt.datetime(2024, 3, 6, 18, tzinfo=UTC)
REFRESH_HOUR = dt.datetime(2024, 3, 25, 14, tzinfo=UTC)
BACKFILL_START = dt.datetime(2024, 3, 1, 0, tzinfo=UTC)
BACKFILL_END = dt.datetime(2024, 3, 30, 23, tzinfo=UTC)
MARKER_START = dt.datetime(2024, 3, 1, 0, tzinfo=UTC)
MARKER_END = dt.datetime(2024, 3, 28, 23, tzinfo=UTC)
SLICE_START = dt.date(2024, 3, 5)
SLICE_END = dt.date(2024, 3, 6)
ROLLUP_CUTOFF = dt.datetime(2024, 3, 15, tzinfo=UTC)
MERGE_CUTOFF = dt.datetime(2024, 3, 15, 0, tzinfo=UTC)
BACKFILL_DAYS_PER_STEP = 7


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(tm.LINE_SCHEMA).parquet(table_path(source_dir, "log_lines")).select(*tm.LINE_COLUMNS)


def _loc(spark: SparkSession, source_dir: str, spec: tables.TableSpec, namespace: str = "") -> str:
    """Location of a table; ``namespace`` keeps a job's private copy apart from the shared one."""
    ns = f"/{namespace}" if namespace else ""
    return f"{lake_root(spark, source_dir)}{ns}/{spec.name.replace('.', '/')}"


# ---------------------------------------------------------------- bronze

def bronze_rows(spark: SparkSession, line_rows: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bronze rows of the folder hours [start, end], plus a marker row per hour without lines."""
    part = store(tm.in_folder_hours(line_rows, start, end))  # few of the lines, used twice
    markers = tm.empty_hour_markers(tm.empty_hours(part, tm.hours_between(spark, start, end)))
    return tm.telemetry_bronze(part).unionByName(markers)


def bronze_part(spark: SparkSession, bronze: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The rows of stored bronze rows in the folder hours [start, end], plus a marker row per hour without lines."""
    first, last = (F.struct(F.lit(t.date()), F.lit(t.hour)) for t in (start, end))
    part = (bronze.where(tables.slice_filter("date_range", start=start.date(), end=end.date()))
                  .where(F.struct("p_ingest_date_utc", "p_ingest_hour_utc").between(first, last)))
    hours = part.select("p_ingest_date_utc", "p_ingest_hour_utc").distinct()
    empty = tm.hours_between(spark, start, end).join(hours, hours.columns, "left_anti")
    return part.unionByName(tm.empty_hour_markers(empty))


def write_bronze(spark: SparkSession, rows: DataFrame, location: str) -> None:
    """Replace the bronze hours present in ``rows``, each hour's rows clustered by event name."""
    tables.ensure_table(spark, BRONZE, location)
    tables.write_slice(rows, BRONZE, location, mode="overwrite")


def bronze_hour_job(spark: SparkSession, source_dir: str, hour: dt.datetime = HOUR) -> DataFrame:
    """Load one hour folder into bronze, replacing only that hour; an empty hour gets a marker row."""
    location = _loc(spark, source_dir, BRONZE)
    # a plain substring test on the path reaches the Parquet scan; the exact folder test follows
    candidates = lines(spark, source_dir).where(F.col("file_path").contains(f"/{hour:%Y/%m/%d/%H}/"))
    rows = bronze_rows(spark, candidates, hour, hour)
    write_bronze(spark, rows, location)
    return (tables.read_table(spark, BRONZE, location)
                  .where(tables.slice_filter("hour_slice", date=hour.date(), hour=hour.hour)).select(*tm.BRONZE_COLUMNS))


FINISHED = "finished"


def _done_steps(spark: SparkSession, progress: str) -> tuple[int, set[str]]:
    """The number of the current run over a range, and the steps it has written so far."""
    try:
        rows = spark.read.parquet(progress).distinct().collect()
    except Exception as err:  # no progress recorded yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return 0, set()
    number = sum(r["step"] == FINISHED for r in rows)
    return number, {r["step"] for r in rows if r["run"] == number}


def bronze_backfill_job(spark: SparkSession, source_dir: str, start: dt.datetime = BACKFILL_START,
                        end: dt.datetime = BACKFILL_END, days_per_step: int = BACKFILL_DAYS_PER_STEP) -> DataFrame:
    """Load every hour folder in [start, end] into bronze, a few days per step.

    Each step replaces only its own hours and is recorded in a progress
    table once written, so a stopped backfill resumes with the first
    unfinished step. Once all steps are done the run counts as finished: the
    next one loads every hour again and so takes lines delivered since.
    """
    location = _loc(spark, source_dir, BRONZE)
    progress = f"{lake_root(spark, source_dir)}/telemetry/_backfill_progress/{start:%Y%m%d%H}-{end:%Y%m%d%H}"
    run, done = _done_steps(spark, progress)

    def record(step: str) -> None:
        spark.createDataFrame([(run, step)], "run int, step string").write.mode("append").parquet(progress)

    parsed = None
    step_start = start
    while step_start <= end:
        step_end = min(step_start + dt.timedelta(days=days_per_step) - dt.timedelta(hours=1), end)
        step = f"{step_start:%Y%m%d%H}"
        if step not in done:
            if parsed is None:  # read and parse the lines once, not in every step
                parsed = store(tm.telemetry_bronze(tm.in_folder_hours(lines(spark, source_dir), step_start, end)))
            write_bronze(spark, bronze_part(spark, parsed, step_start, step_end), location)
            record(step)
        step_start = step_end + dt.timedelta(hours=1)
    record(FINISHED)
    lo, hi = start.date(), end.date()
    table = tables.read_table(spark, BRONZE, location).where(tables.slice_filter("date_range", start=lo, end=hi))
    inst = F.make_timestamp(F.year("p_ingest_date_utc"), F.month("p_ingest_date_utc"),
                            F.dayofmonth("p_ingest_date_utc"), F.col("p_ingest_hour_utc"), F.lit(0), F.lit(0),
                            F.lit("UTC"))
    return table.where(inst.between(F.lit(start), F.lit(end))).select(*tm.BRONZE_COLUMNS)


def bronze_slice_read(spark: SparkSession, source_dir: str, start: dt.date = SLICE_START,
                      end: dt.date = SLICE_END) -> DataFrame:
    """Log lines whose delivery folder date lies in [start, end], with folder date and hour."""
    rows = tm.with_folder(lines(spark, source_dir))
    rows = rows.where(tables.slice_filter("date_range", start=start, end=end))
    return rows.select("file_path", "p_ingest_date_utc", "p_ingest_hour_utc", "category", "time_stamp",
                       "service_name", "session_id", "transaction_id", "body_message")


def empty_hour_markers(spark: SparkSession, source_dir: str, start: dt.datetime = MARKER_START,
                       end: dt.datetime = MARKER_END) -> DataFrame:
    """Hours in [start, end] whose folder holds no line."""
    return tm.empty_hours(lines(spark, source_dir), tm.hours_between(spark, start, end))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return tm.late_arrivals(lines(spark, source_dir))


def unparsable_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tm.unparsable_lines(lines(spark, source_dir))


def duplicate_log_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return tm.duplicate_events(lines(spark, source_dir))


# ---------------------------------------------------------------- silver


def stored_events(spark: SparkSession, silver_location: str) -> DataFrame:
    """Events from a silver table written by ``silver_job``, for the version analytics.

    On a cluster, build silver once and run the analytics of
    ``tessera.operators.versions`` on this frame instead of re-parsing lines.
    """
    return tables.read_table(spark, SILVER, silver_location).drop("event_key")


def events(spark: SparkSession, source_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver events parsed from the delivered lines once and stored for the query's branches."""
    source = lines(spark, source_dir)
    return store(tm.silver_events(source, extra=extra, tasks=tm.grouping_tasks(source)))


def silver_hourly_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    return tm.hourly_version_aggregate(events(spark, source_dir))


def session_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return tm.session_timeline(lines(spark, source_dir), prepare=materialize)


def rollup_old_events(spark: SparkSession, source_dir: str, cutoff: dt.datetime = ROLLUP_CUTOFF) -> DataFrame:
    return tm.rollup_old_events(events(spark, source_dir), cutoff)


# ---------------------------------------------------------------- erasure and gold merges


def histories_from(silver: DataFrame):
    """A function giving the full histories of some users from the silver events."""
    def build(users: DataFrame) -> DataFrame:
        return vs.version_history(vs.reports(silver.join(users, on="user_id", how="left_semi")))
    return build
