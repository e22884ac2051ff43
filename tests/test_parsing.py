from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import logs
from tessera.functions.versions import version_parts
from tessera.operators import telemetry as tm
from tessera.operators import versions as vs

# Bodies below are made up for the test.
BODIES = [
    ("{ 'Name': 'SoftwareVersion', 'UserId': 7, 'Version': 1.10.00, 'Device': 'Desk, top'}", True),
    ("{ 'Name': 'SoftwareVersion', 'UserId': 7, 'Version': 3.10}", True),
    ("  { 'Name': 'Issue', 'Message': 'a } b, c'}  ", True),
    ("{ 'Name': 'FeatureUse", False),
    ("{ 'Name': 'Issue', 'Message': 'cut off }", False),
    ("", False),
    ("{ 'UserId': 7, 'Name': 'X'}", False),
    ("{ 'Name': 'X' }", True),
]


@pytest.mark.parametrize("body,complete", BODIES)
def test_complete_body(spark, body, complete):
    got = spark.createDataFrame([(body,)], "b string").select(logs.is_complete_body(F.col("b"))).first()[0]
    assert got is complete


def test_body_fields_keep_versions_as_text(spark):
    body = "{ 'Name': 'SoftwareVersion', 'UserId': 7000000179, 'Version': 1.10.00, 'Device': 'Desk, top', 'InstallSource': ' Store '}"
    row = spark.createDataFrame([(body,)], "b string").select(
        logs.body_field(F.col("b"), "Name").alias("name"), logs.body_field(F.col("b"), "UserId").alias("user"),
        logs.body_field(F.col("b"), "Version").alias("version"), logs.body_field(F.col("b"), "Device").alias("device"),
        logs.body_field(F.col("b"), "InstallSource").alias("source"),
        logs.body_field(F.col("b"), "Feature").alias("missing")).first()
    assert row["name"] == "SoftwareVersion" and row["user"] == "7000000179"
    assert row["version"] == "1.10.00" and row["device"] == "Desk, top"
    assert row["source"] == " Store " and row["missing"] is None


def test_event_time_with_and_without_millis(spark):
    df = spark.createDataFrame([("2024-03-01T00:37:08.257+0000",), ("2024-03-01T00:34:12+0000",), ("-",),
                                ("2024-03-01 00:34:12+0000",), ("2024-03-01T00:34:12+0100",)], "t string")
    got = [r[0] for r in df.select(logs.event_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 0, 37, 8, 257000)
    assert got[1] == dt.datetime(2024, 3, 1, 0, 34, 12)
    assert got[2:] == [None, None, None]


def test_folder_parts(spark):
    df = spark.createDataFrame([("service-logs/2024/03/06/18/p000-0000-redelivered.tsv",)], "p string")
    row = df.select(logs.folder_date(F.col("p")), logs.folder_hour(F.col("p")), logs.folder_instant(F.col("p"))).first()
    assert row[0] == dt.date(2024, 3, 6) and row[1] == 18 and row[2] == dt.datetime(2024, 3, 6, 18)


def test_transaction_number(spark):
    df = spark.createDataFrame([("9",), ("10",), ("x1",), ("",)], "t string")
    assert [r[0] for r in df.select(logs.transaction_number(F.col("t"))).collect()] == [9, 10, None, None]


def test_version_order(spark):
    df = spark.createDataFrame([("1.10.00",), ("1.9.03",), ("1.9",), ("3.10",), ("3.10.07",)], "v string")
    got = [r["v"] for r in df.orderBy(version_parts(F.col("v"))).collect()]
    assert got == ["1.9", "1.9.03", "1.10.00", "3.10", "3.10.07"]


def test_odd_times_and_values(spark):
    # made up for the test
    df = spark.createDataFrame([("0000-01-01T00:00:00+0000", "{ 'Name':  Is sue  , 'Message': '', 'Code': ' a b '}"),
                                ("2024-02-30T00:00:00+0000", " { 'Name': 'Issue', 'Name': 'Other'} "),
                                ("2024-03-01T00:00:00+0000\n", "{ 'Name': 'cut off")], "t string, b string")
    b = F.col("b")
    rows = df.select(logs.event_time(F.col("t")), logs.event_name(b), *[logs.body_field(b, k) for k in ("Message", "Code")]).collect()
    assert [tuple(r) for r in rows] == [(None, "Is sue", "", " a b "), (None, "Issue", None, None), (None, None, None, None)]


@pytest.mark.parametrize("find", [tm.distinct_events, tm.delivered_events])
def test_texts_are_grouped_only_after_they_are_dealt_out(spark, find):
    """A reading task that groups whole texts needs memory for all of its files."""
    plan = find(spark.createDataFrame([], tm.LINE_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    steps = [s for s in plan.split("\n") if "Aggregate" in s or "Exchange" in s]
    assert "Exchange" in steps[-1] and sum("Exchange" in s for s in steps) == 1


def test_lines_are_grouped_in_more_tasks_as_they_grow(spark, small, monkeypatch):
    """A task holds the texts it groups, so each gets a bounded number of lines, and a session's lines stay together."""
    monkeypatch.setattr(tm, "LINES_PER_TASK", 50)
    lines = spark.read.schema(tm.LINE_SCHEMA).parquet(f"{small}/log_lines.parquet").limit(2000).localCheckpoint()
    tasks = tm.grouping_tasks(lines)
    assert tasks == max(40, spark.sparkContext.defaultParallelism)
    events = tm.distinct_events(lines, tasks)
    assert events.rdd.getNumPartitions() == tasks
    placed = events.withColumn("task", F.spark_partition_id()).groupBy("session_id", F.substring("time_stamp", 1, 13))
    assert placed.agg(F.countDistinct("task").alias("n")).where("n > 1").count() == 0


def test_lines_are_dealt_out_as_they_are_read(spark, monkeypatch):
    """Dealt out to more than 200 tasks, lines are first gathered in memory by the task that reads them."""
    monkeypatch.setattr(tm, "LINES_PER_TASK", 1)
    lines = spark.range(1500)
    assert tm.grouping_tasks(lines) == max(200, spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(tm, "MOST_LINES_PER_TASK", 2)
    assert tm.grouping_tasks(lines) == max(750, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("summary", [vs.sessions, vs.player_dimension])
def test_only_first_texts_are_found_by_sorting(spark, summary):
    """Counts and spans go through hash tables with a row per key; sorted rows would all be held by the task that reads them."""
    events = tm.silver_events(spark.createDataFrame([], tm.LINE_SCHEMA))
    plan = summary(events)._jdf.queryExecution().executedPlan().toString()
    sorting = [step for step in plan.split("\n") if "SortAggregate" in step]
    assert sorting and not any("count(" in step or "max(" in step for step in sorting)


def test_install_sources_are_not_gathered_in_one_task(spark):
    """Sources are free text, so their number grows with the users; a window over all of them would hold every row."""
    row = "user_id long, ts timestamp, seq long, install_source string"
    events = spark.range(40).selectExpr("id AS user_id", "timestamp_seconds(id) AS ts", "id AS seq",
                                        "concat(' Shop ', id div 2) AS install_source")
    shares = vs.install_sources(events)
    assert "Window" not in shares._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in shares.collect()} == {(f"shop {i}", 2, 0.05) for i in range(20)}
    assert vs.install_sources(spark.createDataFrame([], row)).count() == 0
