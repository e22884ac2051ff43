"""Hourly client logs -> bronze lines -> silver events.

Bronze keeps every line, typed, partitioned by the hour folder it was
delivered to (not the event hour, so a late line lands in a later partition
and is never dropped). Silver keeps one row per event: lines equal in
session, transaction, time text and body are one event, placed in its
earliest folder hour, with the body's fields as columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import logs
from tessera.sources.tables import path_exists

# The six fields of a log line, all text, plus the file it was read from.
LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("body_message", T.StringType()),
])
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]
TSV_SCHEMA = T.StructType(LINE_SCHEMA.fields[1:])

BRONZE_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("body_message", T.StringType()),
    T.StructField("title_session_id", T.StringType()),
    T.StructField("title_transaction_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp_utc", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("p_ingest_date_utc", T.DateType()),
    T.StructField("p_ingest_hour_utc", T.IntegerType()),
])
# The published columns; the table also keeps the time as written, which is part of an event's identity.
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields if f.name != "time_text"]

SILVER_COLUMNS = ["user_id", "ts", "session_id", "seq", "event_name", "version", "device", "feature",
                  "experiment", "variant", "install_source", "p_ingest_date_utc", "p_ingest_hour_utc"]
EVENT_KEY = ["session_id", "transaction_id", "time_stamp", "body_message"]

# Body keys stored in silver beyond its 13 published columns, for notice and issue analytics.
STORED_EXTRA = ("Kind", "TargetVersion", "Severity")

SOFTWARE_VERSION, DEVICE_INFO, NOTIFICATION = "SoftwareVersion", "DeviceInfo", "Notification"
FEATURE_USED, ISSUE = "FeatureUsed", "Issue"


def read_hourly_logs(spark: SparkSession, root: str, hours: list[dt.datetime]) -> DataFrame:
    """Lines of the given hour folders ``root/YYYY/MM/DD/HH/*.tsv`` with the six declared fields.

    Fields are tab-separated with no quoting, so quotes in bodies stay text.
    A missing folder is not an error: it contributes no lines.
    """
    paths = [f"{root.rstrip('/')}/{h:%Y/%m/%d/%H}" for h in hours]
    reader = (spark.read.schema(TSV_SCHEMA).option("sep", "\t").option("quote", "\u0000")
                   .option("escape", "\u0000").option("ignoreMissingFiles", True)
                   .option("pathGlobFilter", "*.tsv"))
    existing = [p for p in paths if path_exists(spark, p)]
    if not existing:
        return spark.createDataFrame([], LINE_SCHEMA)
    df = reader.csv(existing)
    return df.select(F.col("_metadata.file_path").alias("file_path"), *TSV_SCHEMA.fieldNames())


def with_folder(lines: DataFrame) -> DataFrame:
    """Add the folder's date, hour and start instant from file_path."""
    path = F.col("file_path")
    return lines.withColumns({"p_ingest_date_utc": logs.folder_date(path),
                              "p_ingest_hour_utc": logs.folder_hour(path),
                              "folder_hour": logs.folder_instant(path)})


def in_folder_hours(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lines whose folder hour lies in [start, end], both inclusive."""
    inst = logs.folder_instant(F.col("file_path"))
    return lines.where(inst.between(F.lit(start), F.lit(end)))


def telemetry_bronze(lines: DataFrame) -> DataFrame:
    """Type and enrich log lines into the bronze table's columns; one row per line, repeats kept."""
    path = F.col("file_path")
    return lines.select(
        F.col("category"), F.col("body_message"), F.col("session_id").alias("title_session_id"),
        F.col("transaction_id").alias("title_transaction_id"), F.col("service_name"),
        logs.event_name(F.col("body_message")).alias("event_name"),
        logs.event_time(F.col("time_stamp")).alias("event_timestamp_utc"),
        path.alias("file_name"), F.col("time_stamp").alias("time_text"), logs.folder_date(path).alias("p_ingest_date_utc"),
        logs.folder_hour(path).alias("p_ingest_hour_utc"))


def hours_between(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per whole hour from start to end inclusive: p_ingest_date_utc, p_ingest_hour_utc, folder_hour."""
    seq = F.explode(F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"),
                               F.expr("INTERVAL 1 HOUR"))).alias("folder_hour")
    return (spark.range(1).select(seq)
                 .select(F.to_date("folder_hour").alias("p_ingest_date_utc"),
                         F.hour("folder_hour").alias("p_ingest_hour_utc"), "folder_hour"))


def empty_hours(lines: DataFrame, hours: DataFrame) -> DataFrame:
    """Hours of ``hours`` whose folder holds no line."""
    present = with_folder(lines).select("p_ingest_date_utc", "p_ingest_hour_utc").distinct()
    return (hours.join(present, on=["p_ingest_date_utc", "p_ingest_hour_utc"], how="left_anti")
                 .select("p_ingest_date_utc", "p_ingest_hour_utc"))


def empty_hour_markers(empty: DataFrame) -> DataFrame:
    """One bronze marker row per empty hour: category EMPTY_HOUR, partition values, nulls elsewhere."""
    cols = []
    for f in BRONZE_SCHEMA.fields:
        if f.name in ("p_ingest_date_utc", "p_ingest_hour_utc"):
            cols.append(F.col(f.name))
        elif f.name == "category":
            cols.append(F.lit(logs.EMPTY_HOUR).alias("category"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return empty.select(*cols)


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Lines counted by event hour and the later folder hour they were delivered to."""
    ts = logs.event_time(F.col("time_stamp"))
    rows = lines.select(F.date_trunc("hour", ts).alias("event_hour"),
                        logs.folder_instant(F.col("file_path")).alias("folder_hour"))
    late = rows.where(F.col("folder_hour") > F.col("event_hour"))
    return (late.groupBy("event_hour", "folder_hour").agg(F.count(F.lit(1)).alias("lines"))
                .select("event_hour", "folder_hour",
                        ((F.unix_seconds("folder_hour") - F.unix_seconds("event_hour")) / 3600)
                        .cast("int").alias("delay_hours"), "lines"))


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """Lines with a bad time, a bad body or both, unchanged, with the reason."""
    bad_time = logs.event_time(F.col("time_stamp")).isNull()
    bad_body = ~logs.is_complete_body(F.col("body_message"))
    reason = (F.when(bad_time & bad_body, "both").when(bad_time, "bad_time").when(bad_body, "bad_body"))
    return (lines.select("file_path", "session_id", "transaction_id", "time_stamp", "body_message",
                         reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))


def duplicate_events(lines: DataFrame) -> DataFrame:
    """Events delivered more than once: copies and distinct files per event."""
    return (lines.groupBy(*EVENT_KEY)
                 .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_path").alias("files"))
                 .where(F.col("copies") > 1))


def event_key(*cols: Column) -> Column:
    """A collision-resistant key of an event's four identifying texts."""
    return F.sha2(F.to_json(F.array(*cols)), 256)


# Lines that one task groups into events at most, give or take; their texts are held in its memory.
LINES_PER_TASK = 200_000
# The same where more tasks would make the tasks that read the lines hold them instead.
MOST_LINES_PER_TASK = 1_000_000


def grouping_tasks(lines: DataFrame) -> int:
    """The number of tasks to group ``lines`` in; counting stored lines reads no column of them.

    Rows dealt out to at most ``spark.shuffle.sort.bypassMergeThreshold`` tasks are written as they
    are read. For more tasks, each reading task first gathers all its rows in memory, so that number
    is passed only when the grouping tasks would get too large.
    """
    context, count = lines.sparkSession.sparkContext, lines.count()
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(-(-count // LINES_PER_TASK), max(direct, -(-count // MOST_LINES_PER_TASK)))
    return max(context.defaultParallelism, tasks)


def _parsable_events(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Key texts and folder hour of every line with a valid time and a complete body, dealt out to be grouped.

    The lines are dealt out before they are grouped: a table of whole texts kept by
    each reading task would grow with the size of the files. Copies of an event share
    its session and time, and lines of one session stay together, so that the texts
    they have in common compress; a long session is split by the hour.
    """
    rows = lines.where(logs.event_time(F.col("time_stamp")).isNotNull() & logs.is_complete_body(F.col("body_message")))
    rows = rows.select(*EVENT_KEY, logs.folder_instant(F.col("file_path")).alias("folder_hour"),
                       F.substring("time_stamp", 6, 8).alias("_hour"))
    by = ["session_id", "_hour"]
    return rows.repartition(tasks, *by) if tasks else rows.repartition(*by)


def delivered_events(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per parsable event and folder hour that delivered it."""
    return _parsable_events(lines, tasks).distinct().drop("_hour")


def distinct_events(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per parsable event (valid time, complete body), in its earliest folder hour.

    ``tasks`` is the number of tasks that group the lines, by default the session's number.
    """
    return (_parsable_events(lines, tasks).groupBy("_hour", *EVENT_KEY).agg(F.min("folder_hour").alias("folder_hour"))
                                          .drop("_hour"))


def event_deliveries(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per parsable event with ``hours``, all folder hours that delivered it, in order."""
    return (_parsable_events(lines, tasks).groupBy("_hour", *EVENT_KEY)
            .agg(F.array_sort(F.collect_set("folder_hour")).alias("hours")).drop("_hour"))


def with_body_pairs(events: DataFrame) -> DataFrame:
    """Add ``_keys`` and ``_values``: every key-value pair of the body, from one scan of the text.

    The arrays come out of a one-row generator, which filters on fields
    derived from them cannot be pushed below; so the scan runs once per
    event even when later steps filter on body fields.
    """
    keys, values = logs.body_pairs(F.col("body_message"))
    return events.select("*", F.inline(F.array(F.struct(keys.alias("_keys"), values.alias("_values")))))


def body_value(key: str) -> Column:
    """A body field from the ``_keys``/``_values`` arrays of ``with_body_pairs``."""
    return logs.pair_value(F.col("_keys"), F.col("_values"), key)


def parse_events(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Body fields as columns: the 13 silver columns, ``event_key`` and any ``extra`` body keys.

    An extra key ``Kind`` becomes column ``kind``.
    """
    return with_body_pairs(events).select(
        body_value("UserId").try_cast("bigint").alias("user_id"),
        logs.event_time(F.col("time_stamp")).alias("ts"),
        F.col("session_id"),
        logs.transaction_number(F.col("transaction_id")).alias("seq"),
        body_value("Name").alias("event_name"),
        body_value("Version").alias("version"),
        body_value("Device").alias("device"),
        body_value("Feature").alias("feature"),
        body_value("Experiment").alias("experiment"),
        body_value("Variant").alias("variant"),
        body_value("InstallSource").alias("install_source"),
        F.to_date("folder_hour").alias("p_ingest_date_utc"),
        F.hour("folder_hour").alias("p_ingest_hour_utc"),
        event_key(*[F.col(c) for c in EVENT_KEY]).alias("event_key"),
        *[body_value(key).alias(_snake(key)) for key in extra],
    )


def _snake(key: str) -> str:
    return "".join("_" + ch.lower() if ch.isupper() and i else ch.lower() for i, ch in enumerate(key))


def silver_events(lines: DataFrame, with_key: bool = False, extra: tuple[str, ...] = (),
                  tasks: int | None = None) -> DataFrame:
    """Parsed, deduplicated events with the 13 silver columns.

    ``with_key`` gives the stored form: ``event_key`` plus the notice and
    issue fields kept in the silver table. ``tasks`` is as in ``distinct_events``.
    """
    if with_key:
        extra = tuple(dict.fromkeys((*extra, *STORED_EXTRA)))
    events = parse_events(distinct_events(lines, tasks), extra)
    return events if with_key else events.drop("event_key")


def bronze_as_lines(bronze: DataFrame) -> DataFrame:
    """Bronze rows back in line form, marker rows dropped."""
    return (bronze.where(F.coalesce(F.col("category") != logs.EMPTY_HOUR, F.lit(True)))
                  .select(F.col("file_name").alias("file_path"), "category", F.col("time_text").alias("time_stamp"),
                          "service_name", F.col("title_session_id").alias("session_id"),
                          F.col("title_transaction_id").alias("transaction_id"), "body_message"))


def numbered_within(df: DataFrame, keys: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number rows 1, 2, 3 ... within ``keys`` in ``order`` without sorting a key in one task.

    ``bucket`` must grow with ``order`` (an hour of the first order column,
    say). Rows are numbered inside ``(keys, bucket)``; each bucket is offset
    by the row counts of the key's earlier buckets.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = df.withColumn("_rn", F.row_number().over(inner))
    counts = rows.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (rows.join(offsets, on=[*keys, bucket], how="inner")
                .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
                .drop("_rn", "_off"))


def session_timeline(lines: DataFrame, prepare=None) -> DataFrame:
    """Each session's events numbered by time, then transaction id as a number, then body.

    ``prepare`` may materialize the parsed events (for example with a
    checkpoint) before they feed both the numbering and its bucket offsets.
    """
    events = with_body_pairs(distinct_events(lines).where(F.col("session_id") != ""))
    rows = events.select(
        "session_id", logs.event_time(F.col("time_stamp")).alias("ts"),
        logs.transaction_number(F.col("transaction_id")).alias("transaction_id"),
        body_value("Name").alias("event_name"), body_value("UserId").try_cast("bigint").alias("user_id"),
        "body_message").withColumn("_bucket", F.date_trunc("hour", "ts"))
    if prepare is not None:
        rows = prepare(rows)
    numbered = numbered_within(rows, ["session_id"], "_bucket",
                               [F.col("ts"), F.col("transaction_id"), F.col("body_message")], "step")
    return numbered.select("session_id", "step", "ts", "transaction_id", "event_name", "user_id")


def filter_events(events: DataFrame, names: list[str] | tuple[str, ...] = (SOFTWARE_VERSION, DEVICE_INFO,
                                                                          NOTIFICATION)) -> DataFrame:
    """Silver events of the given event names (by default the version, device and notice events)."""
    return events.where(F.col("event_name").isin(list(names)))


def rollup_old_events(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Events before ``cutoff`` become daily counts; newer events and version reports keep detail."""
    cut = F.lit(cutoff).cast("timestamp")
    keep = (F.col("ts") >= cut) | (F.col("event_name") == SOFTWARE_VERSION)
    detail = events.where(keep).select(F.to_date("ts").alias("event_date"), "user_id", "event_name", "ts", "seq",
                                       "version", F.lit(1).cast("bigint").alias("events"))
    rolled = (events.where(~keep).groupBy(F.to_date("ts").alias("event_date"), "user_id", "event_name")
                    .agg(F.count(F.lit(1)).alias("events"))
                    .select("event_date", "user_id", "event_name", F.lit(None).cast("timestamp").alias("ts"),
                            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("version"),
                            "events"))
    return detail.unionByName(rolled)


def hourly_version_aggregate(events: DataFrame) -> DataFrame:
    """Version reports per ingest hour, user, version and device: count, first and last time."""
    reports = events.where((F.col("event_name") == SOFTWARE_VERSION) & F.col("user_id").isNotNull())
    return (reports.groupBy("p_ingest_date_utc", "p_ingest_hour_utc", "user_id", "version", "device")
                   .agg(F.count(F.lit(1)).alias("reports"), F.min("ts").alias("first_ts"),
                        F.max("ts").alias("last_ts")))
