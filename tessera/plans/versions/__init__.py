"""Software-version analytics over telemetry events.

Each query takes ``(spark, source_dir)``, parses and deduplicates
``log_lines.parquet`` into events and answers one question about which
versions users run. ``version_history_job`` and ``fact_version_daily_job``
also publish gold tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import telemetry as tm
from tessera.operators import versions as vs
from tessera.plans import table_path
from tessera.plans.telemetry import events, lines
from tessera.plans.telemetry.specs import FACT_VERSION_DAILY, HISTORY
from tessera.session import lake_root, materialize, use_utc
from tessera.sources import tables

UTC = dt.timezone.utc
# Default parameters of the scheduled reports.
AT = dt.datetime(2024, 3, 29, tzinfo=UTC)
DAYS = 7
NOTICE_WITHIN_HOURS = 72
NOTICE_FIELDS = ("Kind", "TargetVersion")


def _loc(spark: SparkSession, source_dir: str, spec: tables.TableSpec) -> str:
    return f"{lake_root(spark, source_dir)}/{spec.name.replace('.', '/')}"


def version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version each asked user had at each asked instant."""
    lookups = spark.read.parquet(table_path(source_dir, "version_lookups")).select("lookup_id", "user_id", "as_of")
    return vs.version_as_of(vs.reports(events(spark, source_dir)), lookups)


def version_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.version_dimension(events(spark, source_dir))


def device_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.device_dimension(events(spark, source_dir))


def player_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.player_dimension(events(spark, source_dir))


def active_versions(spark: SparkSession, source_dir: str, at: dt.datetime = AT, days: int = DAYS) -> DataFrame:
    return vs.active_versions(events(spark, source_dir), at, days)


def shutdown_impact(spark: SparkSession, source_dir: str, at: dt.datetime = AT, days: int = DAYS) -> DataFrame:
    return vs.shutdown_impact(events(spark, source_dir), at, days)


def version_device_distribution(spark: SparkSession, source_dir: str, at: dt.datetime = AT) -> DataFrame:
    return vs.version_device_distribution(events(spark, source_dir), at)


def notification_status(spark: SparkSession, source_dir: str, within_hours: int = NOTICE_WITHIN_HOURS) -> DataFrame:
    return vs.notification_status(events(spark, source_dir, NOTICE_FIELDS), within_hours)


def feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.feature_usage(events(spark, source_dir))


def active_experiments(spark: SparkSession, source_dir: str, at: dt.datetime = AT, days: int = DAYS) -> DataFrame:
    return vs.active_experiments(events(spark, source_dir), at, days)


def install_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.install_sources(events(spark, source_dir))


def issues_per_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.issues_per_version(events(spark, source_dir, ("Severity",))) \
             .select("version", "events", "issues", "affected_users", "crashes", "issues_per_event", "issue_rank")


def retention_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.retention_by_version(events(spark, source_dir))


def release_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.release_cadence(events(spark, source_dir))


def session_length_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.session_length_by_version(events(spark, source_dir)) \
             .select("version", "version_order", "sessions", "avg_length_seconds", "correlation")


def daily_version_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.daily_version_share(events(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.approx_daily_active_users(events(spark, source_dir))


def session_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.session_length_quantiles(events(spark, source_dir))


def version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History computed directly from the delivered lines, without writing tables."""
    return vs.version_history(vs.reports(events(spark, source_dir)))
