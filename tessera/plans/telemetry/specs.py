"""Declared telemetry tables: bronze lines, silver events, gold history and daily fact."""

from __future__ import annotations

from pyspark.sql import types as T

from tessera.operators.telemetry import BRONZE_SCHEMA
from tessera.operators.versions import HISTORY_TYPE
from tessera.sources.tables import TableSpec

PARTITIONS = ("p_ingest_date_utc", "p_ingest_hour_utc")

BRONZE = TableSpec(
    name="telemetry.bronze_log_lines",
    schema=BRONZE_SCHEMA,
    partition_by=PARTITIONS,
    cluster_by=("event_name",),
    comment="Every delivered log line, typed, partitioned by the hour folder it arrived in",
    comments={"category": "log category, EMPTY_HOUR on a marker row for an hour with no lines",
              "event_name": "Name of a complete body, else null",
              "event_timestamp_utc": "event time, null when unparsable",
              "file_name": "file the line was read from", "time_text": "event time as the client wrote it",
              "p_ingest_date_utc": "date of the delivery folder", "p_ingest_hour_utc": "hour of the delivery folder"},
)

SILVER = TableSpec(
    name="telemetry.silver_events",
    schema=T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("session_id", T.StringType()), T.StructField("seq", T.LongType()),
        T.StructField("event_name", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("device", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("experiment", T.StringType()), T.StructField("variant", T.StringType()),
        T.StructField("install_source", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("target_version", T.StringType()), T.StructField("severity", T.StringType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("p_ingest_date_utc", T.DateType()), T.StructField("p_ingest_hour_utc", T.IntegerType()),
    ]),
    partition_by=PARTITIONS,
    comment="One row per event, deduplicated, in its earliest delivery hour",
    comments={"event_key": "hash of session, transaction, time text and body identifying the event",
              "kind": "notice kind of Notification events", "target_version": "version an upgrade notice offers",
              "severity": "severity of Issue events",
              "seq": "position of the event in its session"},
)

HISTORY = TableSpec(
    name="telemetry.gold_version_history",
    schema=T.StructType([T.StructField("user_id", T.LongType()), T.StructField("history", HISTORY_TYPE),
                         T.StructField("user_bucket", T.IntegerType())]),
    partition_by=("user_bucket",),
    comment="Per user, the intervals during which each software version was in effect",
)

FACT_VERSION_DAILY = TableSpec(
    name="telemetry.gold_fact_version_daily",
    schema=T.StructType([T.StructField("event_date", T.DateType()), T.StructField("user_id", T.LongType()),
                         T.StructField("version", T.StringType()), T.StructField("device", T.StringType()),
                         T.StructField("events", T.LongType()), T.StructField("sessions", T.LongType())]),
    partition_by=("event_date",),
    comment="Events and sessions per day, user, version in effect and device in effect",
)

DELIVERIES = TableSpec(
    name="telemetry.silver_deliveries",
    schema=T.StructType([T.StructField("event_key", T.StringType()), T.StructField("ts", T.TimestampType()),
                         T.StructField("p_ingest_hour_utc", T.IntegerType()), T.StructField("p_ingest_date_utc", T.DateType())]),
    partition_by=PARTITIONS[:1],
    comment="Every folder hour that delivered an event, one row per event and hour",
)

_FIRST = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
                       T.StructField("rank", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())])

DAILY_ACTIVITY = TableSpec(
    name="telemetry.gold_daily_activity",
    schema=T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("session_id", T.StringType()),
        T.StructField("version", T.StringType()), T.StructField("device", T.StringType()),
        T.StructField("events", T.LongType()), T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("first_report", _FIRST),
        T.StructField("first_source", _FIRST), T.StructField("event_date", T.DateType())]),
    partition_by=("event_date",),
    comment="Events per day, user, session, reported version and device, from which the dimensions are merged",
)

VERSION_DIMENSION = TableSpec(
    name="telemetry.gold_version_dimension",
    schema=T.StructType([
        T.StructField("version", T.StringType()), T.StructField("parts", T.ArrayType(T.IntegerType())),
        T.StructField("version_order", T.IntegerType()), T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("users", T.LongType()),
        T.StructField("major", T.IntegerType())]),
    partition_by=("major",),
    comment="Every reported version with its order, first and last sighting and reporting users",
)

DEVICE_DIMENSION = TableSpec(
    name="telemetry.gold_device_dimension",
    schema=T.StructType([
        T.StructField("device", T.StringType()), T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("users", T.LongType()),
        T.StructField("device_bucket", T.IntegerType())]),
    partition_by=("device_bucket",),
    comment="Every reported device with first and last sighting and users",
)

PLAYER_DIMENSION = TableSpec(
    name="telemetry.gold_player_dimension",
    schema=T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("events", T.LongType()),
        T.StructField("sessions", T.LongType()), T.StructField("first_version", T.StringType()),
        T.StructField("first_install_source", T.StringType()), T.StructField("user_bucket", T.IntegerType())]),
    partition_by=("user_bucket",),
    comment="One row per user with first and last activity, first version and install source, events and sessions",
)
