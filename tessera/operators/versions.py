"""Which software version each user had, and when: history, point-in-time lookups, analytics.

Inputs are silver events (see ``tessera.operators.telemetry``). A *report*
is a SoftwareVersion event with a user and a version. Of several reports of
one user at one instant, the highest transaction number wins, then the
highest version.

Per-user sequences go through ``tessera.operators.sequences`` so a single
very busy user is split over day buckets instead of being sorted in one
task. Per-user totals are plain aggregates, which combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.versions import version_key, version_parts
from tessera.operators.sequences import with_latest_source, with_latest_sources, with_previous
from tessera.operators.telemetry import DEVICE_INFO, FEATURE_USED, ISSUE, NOTIFICATION, SOFTWARE_VERSION

HISTORY_TYPE = T.ArrayType(T.StructType([
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("version", T.StringType()),
]))


def _day(ts: str = "ts") -> Column:
    return F.date_trunc("day", F.col(ts))


def report_rank() -> Column:
    """Order of reports at one instant: transaction number, then version order."""
    return F.struct(F.col("seq"), version_key(F.col("version")))


def reports(events: DataFrame) -> DataFrame:
    """Counting reports: one per user and instant (highest transaction, then highest version)."""
    r = events.where((F.col("event_name") == SOFTWARE_VERSION) & F.col("user_id").isNotNull()
                     & F.col("version").isNotNull() & F.col("ts").isNotNull())
    best = F.max_by(F.struct("version", "device", "seq"), report_rank())
    return (r.groupBy("user_id", "ts").agg(best.alias("b"))
             .select("user_id", "ts", F.col("b.version").alias("version"), F.col("b.device").alias("device"),
                     F.col("b.seq").alias("seq")))


def version_history(report_rows: DataFrame) -> DataFrame:
    """One row per user: intervals [valid_from, valid_to) of consecutive equal versions, last open.

    A change, including a downgrade, opens a new interval (A, A, B, A gives
    three). Changes are found with a bucketed previous-report lookup; only
    change rows are gathered per user, and each interval ends where the
    next one in the sorted array starts. Intervals never overlap.
    """
    r = report_rows.select("user_id", "ts", "version").withColumn("_day", _day())
    r = with_previous(r, ["user_id"], "_day", [F.col("ts")], F.col("version"), "_prev_version")
    changes = r.where(F.col("_prev_version").isNull() | (F.col("_prev_version") != F.col("version")))
    starts = (changes.groupBy("user_id")
                     .agg(F.array_sort(F.collect_list(F.struct(F.col("ts").alias("valid_from"),
                                                               F.col("version")))).alias("_starts")))
    history = F.transform(F.col("_starts"), lambda x, i: F.struct(
        x["valid_from"].alias("valid_from"),
        F.try_element_at(F.col("_starts"), (i + 2).cast("int"))["valid_from"].alias("valid_to"),
        x["version"].alias("version")))
    return starts.select("user_id", history.alias("history"))


def version_as_of(report_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup (user, instant): the version of the user's latest report at or before it."""
    src = report_rows.select("user_id", F.col("ts").alias("t"), F.lit(0).alias("_probe"), "seq", "version",
                             F.lit(None).cast("bigint").alias("lookup_id"), F.lit(None).cast("timestamp").alias("as_of"))
    probes = lookups.select("user_id", F.col("as_of").alias("t"), F.lit(1).alias("_probe"),
                            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("version"),
                            "lookup_id", "as_of")
    both = src.unionByName(probes).withColumn("_day", _day("t"))
    known = both.where(F.col("user_id").isNotNull())
    found = with_latest_source(known, ["user_id"], "_day",
                               [F.col("t"), F.col("_probe"), F.col("seq"), version_key(F.col("version"))],
                               F.col("_probe") == 0, F.col("version"), "version_as_of")
    answered = found.where(F.col("_probe") == 1).select("lookup_id", "user_id", "as_of",
                                                       F.col("version_as_of").alias("version"))
    unknown = probes.where(F.col("user_id").isNull()).select("lookup_id", "user_id", "as_of", "version")
    return answered.unionByName(unknown)


def user_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def fact_version_daily(events: DataFrame) -> DataFrame:
    """Events and sessions per day, user, version in effect and device in effect.

    The version is that of the user's latest report at or before the event;
    the device that of the latest SoftwareVersion or DeviceInfo event. Both
    come from one pass in which every event is a probe and a possible source.
    """
    ev = user_events(events).withColumn("_day", _day())
    is_report = (F.col("event_name") == SOFTWARE_VERSION) & F.col("version").isNotNull()
    is_device = F.col("event_name").isin(SOFTWARE_VERSION, DEVICE_INFO)
    found = with_latest_sources(ev, ["user_id"], "_day", "ts",
                                [F.col("seq"), version_key(F.col("version")), F.col("device")],
                                [(is_report, F.col("version"), "_version_now"),
                                 (is_device, F.col("device"), "_device_now")])
    session = F.when(F.col("session_id") != "", F.col("session_id"))
    return (found.groupBy(F.to_date("ts").alias("event_date"), "user_id", F.col("_version_now").alias("version"),
                          F.col("_device_now").alias("device"))
                 .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(session).alias("sessions")))


def current_reports(events: DataFrame, at: dt.datetime) -> DataFrame:
    """Each user's latest counting report at or before ``at``: user_id, version, device."""
    r = reports(events).where(F.col("ts") <= F.lit(at).cast("timestamp"))
    latest = F.max_by(F.struct("version", "device"), F.struct(F.col("ts"), report_rank()))
    return r.groupBy("user_id").agg(latest.alias("l")).select("user_id", F.col("l.version").alias("version"),
                                                               F.col("l.device").alias("device"))


def active_users(events: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Users with an event in (at - days, at]."""
    end = F.lit(at).cast("timestamp")
    start = F.lit(at - dt.timedelta(days=days)).cast("timestamp")
    return (user_events(events).where((F.col("ts") > start) & (F.col("ts") <= end))
                               .select("user_id").distinct())


def active_versions(events: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Users per current version among recently active users; users without a report are left out."""
    cur = current_reports(events, at)
    act = active_users(events, at, days).join(cur, on="user_id", how="inner")
    return act.groupBy("version").agg(F.count(F.lit(1)).alias("users"))


def shutdown_impact(events: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Per current version: users on it, users on it or an older version, and that share."""
    counts = active_versions(events, at, days)
    # one row per version: a tiny frame, so a global window is cheap
    w = Window.orderBy(version_parts(F.col("version")), F.col("version")) \
              .rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(F.lit(1))
    return counts.select("version", "users", F.sum("users").over(w).alias("users_at_or_below"),
                         (F.sum("users").over(w) / F.sum("users").over(total)).alias("share_at_or_below"))


def version_device_distribution(events: DataFrame, at: dt.datetime) -> DataFrame:
    """Users by current version and device, with each cell's share of all counted users."""
    cur = current_reports(events, at)
    cells = cur.groupBy("version", "device").agg(F.count(F.lit(1)).alias("users"))
    total = Window.partitionBy(F.lit(1))
    return cells.select("version", "device", "users", (F.col("users") / F.sum("users").over(total)).alias("share"))


def notification_status(events: DataFrame, within_hours: int) -> DataFrame:
    """Per user: not notified, notified, or upgraded within ``within_hours`` of the first upgrade notice."""
    ev = user_events(events)
    users = ev.select("user_id").distinct()
    notices = ev.where((F.col("event_name") == NOTIFICATION) & (F.col("kind") == "UpgradeAvailable")
                       & F.col("target_version").isNotNull())
    first_key = notices.groupBy("user_id").agg(F.min(F.struct("ts", "seq")).alias("k"))
    at_first = notices.join(first_key, on=[notices["user_id"] == first_key["user_id"],
                                           notices["ts"] == first_key["k.ts"],
                                           notices["seq"].eqNullSafe(first_key["k.seq"])], how="left_semi")
    first = (at_first.groupBy("user_id")
                     .agg(F.max_by("target_version", version_key(F.col("target_version"))).alias("target_version"),
                          F.min("ts").alias("first_notice_at")))
    rep = reports(events).select("user_id", F.col("ts").alias("report_ts"), F.col("version").alias("report_version"))
    window_end = F.col("first_notice_at") + F.make_interval(hours=F.lit(within_hours))
    upgrades = (first.join(rep, on="user_id", how="inner")
                     .where((F.col("report_ts") > F.col("first_notice_at")) & (F.col("report_ts") <= window_end)
                            & (version_parts(F.col("report_version")) >= version_parts(F.col("target_version"))))
                     .groupBy("user_id").agg(F.min("report_ts").alias("upgraded_at")))
    out = users.join(first, on="user_id", how="left").join(upgrades, on="user_id", how="left")
    status = (F.when(F.col("first_notice_at").isNull(), "not_notified")
               .when(F.col("upgraded_at").isNotNull(), "upgraded").otherwise("notified"))
    return out.select("user_id", "first_notice_at", "target_version", status.alias("status"), "upgraded_at")


def feature_usage(events: DataFrame) -> DataFrame:
    """Uses and distinct users per (version, feature) of FeatureUsed events."""
    fu = events.where(F.col("event_name") == FEATURE_USED)
    return fu.groupBy("version", "feature").agg(F.count(F.lit(1)).alias("uses"),
                                                F.countDistinct("user_id").alias("users"))


def active_experiments(events: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Users and uses per (version, experiment, variant) in (at - days, at]."""
    end = F.lit(at).cast("timestamp")
    start = F.lit(at - dt.timedelta(days=days)).cast("timestamp")
    fu = events.where((F.col("event_name") == FEATURE_USED) & F.col("user_id").isNotNull()
                      & F.col("experiment").isNotNull() & F.col("variant").isNotNull()
                      & (F.col("ts") > start) & (F.col("ts") <= end))
    return fu.groupBy("version", "experiment", "variant").agg(F.countDistinct("user_id").alias("users"),
                                                              F.count(F.lit(1)).alias("uses"))


def install_sources(events: DataFrame) -> DataFrame:
    """Users by the first install source they reported (trimmed, lower-cased), with shares."""
    src = F.lower(F.trim(F.col("install_source")))
    ev = user_events(events).where(F.col("install_source").isNotNull()).withColumn("_src", src)
    first = ev.groupBy("user_id").agg(F.min(F.struct("ts", "seq", "_src")).alias("f"))
    counts = first.groupBy(F.col("f._src").alias("install_source")).agg(F.count(F.lit(1)).alias("users"))
    # Sources are free text of any number, so only their sum is gathered in one task, not their rows.
    total = counts.agg(F.sum("users").alias("_total"))
    return counts.crossJoin(total).select("install_source", "users", (F.col("users") / F.col("_total")).alias("share"))


def issues_per_version(events: DataFrame) -> DataFrame:
    """Per version: events, issues, affected users, crashes, issues per event and a worst-first rank."""
    ev = events.where(F.col("version").isNotNull())
    is_issue = F.col("event_name") == ISSUE
    per = ev.groupBy("version").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_issue).alias("issues"),
        F.countDistinct(F.when(is_issue, F.col("user_id"))).alias("affected_users"),
        F.count_if(is_issue & (F.col("severity") == "crash")).alias("crashes"))
    ratio = F.col("issues") / F.col("events")
    # one row per version: a tiny frame, so a global window is cheap
    w = Window.orderBy(F.col("issues_per_event").desc())
    return (per.withColumn("issues_per_event", ratio)
               .withColumn("issue_rank", F.dense_rank().over(w).cast("int")))


def _period_version(events: DataFrame, period_start: Column, period_days: int) -> DataFrame:
    """Per (user, period) with activity: events, and the version at the period's end.

    The version is that of the latest report before the period ends, carried
    across periods with a per-user window over period rows only.
    """
    ev = user_events(events).withColumn("period", period_start)
    rep = reports(events).withColumn("period", period_start)
    per = ev.groupBy("user_id", "period").agg(F.count(F.lit(1)).alias("events"))
    last = (rep.groupBy("user_id", "period")
               .agg(F.max_by("version", F.struct(F.col("ts"), report_rank())).alias("last_version")))
    rows = per.join(last, on=["user_id", "period"], how="left")
    upto = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("version", F.last("last_version", ignorenulls=True).over(upto)).drop("last_version")


def retention_by_version(events: DataFrame) -> DataFrame:
    """Per week (Monday start) and version: users, events per user, retained and lost shares.

    The data's last week is left out, since its next week is unknown.
    """
    week = F.to_date(F.date_trunc("week", F.col("ts")))
    rows = _period_version(events, week, 7)
    nxt = Window.partitionBy("user_id").orderBy("period")
    rows = rows.withColumn("retained", (F.lead("period").over(nxt) == F.date_add("period", 7)).cast("int"))
    rows = rows.withColumn("retained", F.coalesce("retained", F.lit(0)))
    last_week = user_events(events).agg(F.max(week).alias("last_week"))
    counted = rows.where(F.col("version").isNotNull()).crossJoin(last_week) \
                  .where(F.col("period") < F.col("last_week"))
    agg = counted.groupBy(F.col("period").alias("week_start"), "version").agg(
        F.count(F.lit(1)).alias("users"), F.sum("events").alias("_events"), F.avg("retained").alias("retained_share"))
    return agg.select("week_start", "version", "users", (F.col("_events") / F.col("users")).alias("events_per_user"),
                      "retained_share", (1 - F.col("retained_share")).alias("lost_share"))


def daily_version_share(events: DataFrame) -> DataFrame:
    """Per UTC day: the share of that day's active users on each version in effect at day end."""
    rows = _period_version(events, F.to_date("ts"), 1).where(F.col("version").isNotNull())
    cells = rows.groupBy(F.col("period").alias("day"), "version").agg(F.count(F.lit(1)).alias("users"))
    per_day = Window.partitionBy("day")
    return cells.select("day", "version", "users", (F.col("users") / F.sum("users").over(per_day)).alias("share"))


def release_cadence(events: DataFrame) -> DataFrame:
    """Per version: first sighting, the next lower version and days since its first sighting."""
    r = events.where((F.col("event_name") == SOFTWARE_VERSION) & F.col("version").isNotNull()
                     & F.col("ts").isNotNull())
    firsts = r.groupBy("version").agg(F.min("ts").alias("first_seen"))
    # one row per version: a tiny frame, so a global window is cheap
    w = Window.orderBy(version_parts(F.col("version")), F.col("version"))
    prev_v, prev_t = F.lag("version").over(w), F.lag("first_seen").over(w)
    return firsts.select("version", "first_seen", prev_v.alias("previous_version"),
                         ((F.unix_micros("first_seen") - F.unix_micros(prev_t)) / 86_400_000_000.0)
                         .alias("days_since_previous"))


def sessions(events: DataFrame) -> DataFrame:
    """Per non-empty session: length in seconds and the version of its earliest version report."""
    ev = events.where((F.col("session_id") != "") & F.col("ts").isNotNull())
    lengths = ev.groupBy("session_id").agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1_000_000.0).alias("length_seconds"))
    # First texts are found by sorting, in memory, the rows that a task reads: so only the reports are sorted.
    first = (ev.where(F.col("event_name") == SOFTWARE_VERSION).groupBy("session_id")
               .agg(F.min_by("version", F.struct("ts", "seq")).alias("version")))
    return lengths.join(first, on="session_id")


def session_length_by_version(events: DataFrame) -> DataFrame:
    """Per starting version: sessions, average length, and the length-to-version-order correlation."""
    s = sessions(events).where(F.col("version").isNotNull())
    # one row per starting version: a tiny frame, so a global window is cheap
    orders = (s.select("version").distinct()
               .withColumn("version_order", F.dense_rank().over(Window.orderBy(version_parts(F.col("version"))))
                           .cast("int")))
    ranked = s.join(orders, on="version")
    corr = ranked.agg(F.corr("length_seconds", F.col("version_order").cast("double")).alias("correlation"))
    per = ranked.groupBy("version", "version_order").agg(F.count(F.lit(1)).alias("sessions"),
                                                         F.avg("length_seconds").alias("avg_length_seconds"))
    return per.crossJoin(corr)


def session_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per starting version: exact session count and approximate median and 90th percentile length."""
    s = sessions(events).where(F.col("version").isNotNull())
    return s.groupBy("version").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("length_seconds", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("length_seconds", 0.9, accuracy).alias("p90_seconds"))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day and the event's own version (HyperLogLog++)."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("version").isNotNull())
    return ev.groupBy(F.to_date("ts").alias("day"), "version").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def version_dimension(events: DataFrame) -> DataFrame:
    """Every reported version: integer parts, order, first and last sighting, reporting users."""
    r = events.where((F.col("event_name") == SOFTWARE_VERSION) & F.col("version").isNotNull())
    per = r.groupBy("version").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                   F.countDistinct("user_id").alias("users"))
    # one row per version: a tiny frame, so a global window is cheap
    w = Window.orderBy(version_parts(F.col("version")))
    return per.select("version", version_parts(F.col("version")).alias("parts"),
                      F.dense_rank().over(w).cast("int").alias("version_order"), "first_seen", "last_seen", "users")


def device_dimension(events: DataFrame) -> DataFrame:
    """Every reported device: first and last sighting and users."""
    d = events.where(F.col("event_name").isin(SOFTWARE_VERSION, DEVICE_INFO) & F.col("device").isNotNull())
    return d.groupBy("device").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                   F.countDistinct("user_id").alias("users"))


def player_dimension(events: DataFrame) -> DataFrame:
    """One row per user: activity span, events, sessions, first version and first install source."""
    ev = user_events(events)
    is_rep = F.col("event_name") == SOFTWARE_VERSION
    src = F.lower(F.trim(F.col("install_source")))
    first_version = F.min_by(F.col("version"), F.when(is_rep, F.struct("ts", "seq", version_key(F.col("version")))))
    first_source = F.min_by(src, F.when(F.col("install_source").isNotNull(), F.struct("ts", "seq", src)))
    spans = ev.groupBy("user_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("sessions"))
    # First texts are found by sorting, in memory, the rows that a task reads: so only rows that have one are sorted.
    firsts = (ev.where(is_rep | F.col("install_source").isNotNull()).groupBy("user_id")
                .agg(first_version.alias("first_version"), first_source.alias("first_install_source")))
    return spans.join(firsts, on="user_id", how="left")


def _first(text: Column, rank: Column) -> Column:
    return F.struct("ts", "seq", rank.cast("array<int>").alias("rank"), text.alias("text"))


def daily_activity(events: DataFrame) -> DataFrame:
    """Events per day, user, session, reported version and device: small partial results that can be merged.

    The three dimensions follow from these rows (``merged_...``), so an hour of new
    events only needs the days it touches counted again.
    """
    report, device = F.col("event_name") == SOFTWARE_VERSION, F.col("event_name").isin(SOFTWARE_VERSION, DEVICE_INFO)
    source = F.lower(F.trim("install_source"))
    rows = events.select(
        "user_id", "session_id", F.when(report, F.col("version")).alias("version"), F.when(device, F.col("device")).alias("device"),
        "ts", F.when(report, _first(F.col("version"), version_parts(F.col("version")))).alias("report"),
        F.when(source.isNotNull(), _first(source, F.lit(None))).alias("source"), F.to_date("ts").alias("event_date"))
    return rows.groupBy("event_date", "user_id", "session_id", "version", "device").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.min("report").alias("first_report"), F.min("source").alias("first_source"))


def _seen(activity: DataFrame, by: str) -> DataFrame:
    return activity.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.countDistinct("user_id").alias("users"))


def merged_versions(activity: DataFrame) -> DataFrame:
    """``version_dimension`` from daily activity."""
    parts = version_parts(F.col("version"))
    order = F.dense_rank().over(Window.orderBy(parts)).cast("int")  # one row per version
    return _seen(activity, "version").select("version", parts.alias("parts"), order.alias("version_order"),
                                             "first_seen", "last_seen", "users")


def merged_devices(activity: DataFrame) -> DataFrame:
    """``device_dimension`` from daily activity."""
    return _seen(activity, "device")


def merged_players(activity: DataFrame) -> DataFrame:
    """``player_dimension`` from daily activity."""
    return activity.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("events").alias("events"),
        F.countDistinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("sessions"),
        F.min("first_report")["text"].alias("first_version"), F.min("first_source")["text"].alias("first_install_source"))
