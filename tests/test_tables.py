"""Table writes: partition replacement, stage-check-publish, compaction and merges."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import telemetry as tm
from tessera.operators.quality import QualityError, fail_if_any
from tessera.sources import tables

SPEC = tables.TableSpec(name="testing.parts", schema=T.StructType([
    T.StructField("v", T.StringType()), T.StructField("k", T.IntegerType())]), partition_by=("k",))


def rows_of(spark, location):
    return sorted(tuple(r) for r in tables.read_table(spark, SPEC, location).collect())


def test_replace_partitions_touches_only_named(spark, scratch):
    loc = f"{scratch}/parts"
    tables.overwrite_table(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "v string, k int"), SPEC, loc)
    new = spark.createDataFrame([("a2", 1)], "v string, k int")
    keys = spark.createDataFrame([(1,), (2,)], "k int")
    tables.replace_partitions(spark, new, SPEC, loc, keys=keys)
    assert rows_of(spark, loc) == [("a2", 1), ("c", 3)]
    tables.replace_partitions(spark, new, SPEC, loc, keys=keys)
    assert rows_of(spark, loc) == [("a2", 1), ("c", 3)]
    with pytest.raises(ValueError):
        tables.replace_partitions(spark, spark.createDataFrame([("x", 9)], "v string, k int"), SPEC, loc, keys=keys)


def test_stage_check_publish_keeps_old_table_on_failure(spark, scratch):
    loc = f"{scratch}/published"
    tables.overwrite_table(spark.createDataFrame([("old", 1)], "v string, k int"), SPEC, loc)

    def reject(staged):
        fail_if_any(staged.where("v = 'bad'"), "bad rows")

    with pytest.raises(QualityError):
        tables.stage_check_publish(spark, spark.createDataFrame([("bad", 1)], "v string, k int"), SPEC, loc, reject)
    assert rows_of(spark, loc) == [("old", 1)]
    out = tables.stage_check_publish(spark, spark.createDataFrame([("new", 2)], "v string, k int"), SPEC, loc, reject)
    assert sorted(tuple(r) for r in out.collect()) == [("new", 2)]
    named = tables.ensure_table(spark, SPEC, loc)
    assert [tuple(r) for r in spark.table(named).collect()] == [("new", 2)]
    with pytest.raises(QualityError):
        tables.stage_check_publish(spark, spark.createDataFrame([("bad", 3)], "v string, k int"), SPEC, loc, reject)
    assert [tuple(r) for r in spark.table(named).collect()] == [("new", 2)]


def test_published_tables_and_views_are_read_by_name(spark, scratch):
    """A failed publication leaves the old rows; a view shows new input rows, a table doesn't."""
    source, name = f"{scratch}/input", "reporting_test.numbers"
    spark.range(3).write.parquet(source)
    tables.publish_view(spark, "reporting_test.doubled", f"SELECT 2 * id AS twice FROM parquet.`{source}`")
    assert tables.publish_table(spark.read.parquet(source), name, f"{scratch}/t").count() == 3
    with pytest.raises(Exception, match="out of range"):
        broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("out of range"))).alias("id"))
        tables.publish_table(broken, name, f"{scratch}/t")
    spark.range(3, 5).write.mode("append").parquet(source)
    other = spark.newSession()
    assert other.table(name).count() == 3
    assert {r[0] for r in other.table("reporting_test.doubled").collect()} == {0, 2, 4, 6, 8}


def test_compaction_limits_rows_per_file(spark, scratch):
    spec = tables.TableSpec(name="testing.compact", schema=SPEC.schema, partition_by=("k",))
    first = f"{scratch}/c1"
    df = spark.range(2000).select(F.col("id").cast("string").alias("v"), (F.col("id") % 3).cast("int").alias("k"))
    df.repartition(40).write.partitionBy("k").parquet(first)
    before = len(glob.glob(f"{first}/**/*.parquet", recursive=True))
    tables.point_table(spark, spec, first)
    out = tables.compact_table(spark, spec, first, f"{scratch}/c2", 500)
    assert spark.table(spec.name).count() == 2000
    files = glob.glob(f"{scratch}/c2/**/*.parquet", recursive=True)
    assert len(files) <= before
    assert all(spark.read.parquet(f).count() <= 500 for f in files)
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0


def silver_lines(spark, rows):
    return spark.createDataFrame(rows, tm.LINE_SCHEMA)


def line(hour: int, seq: int, body: str, ts: str = "2024-03-01T00:10:00.000+0000", session: str = "S1"):
    return (f"logs/2024/03/01/{hour:02d}/f.tsv", "Telemetry", ts, "App", session, str(seq), body)


# Made-up telemetry bodies for the test.
V = "{{ 'Name': 'SoftwareVersion', 'UserId': {user}, 'Version': {version}}}"


def test_only_named_partitions_are_read(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "b", 2), (4, None, 1)], "v int, k string, n int")
    rows.write.partitionBy("k", "n").parquet(f"{scratch}/parts")
    with open(f"{scratch}/parts/k=a/n=1/part-broken.parquet", "w") as file:
        file.write("made up for this test: a file that can't be read")
    stored = spark.read.schema("v int, k string, n int").parquet(f"{scratch}/parts")
    found = lambda *keys: sorted(r.v for r in tables.in_partitions(stored, spark.createDataFrame(keys, "k string, n int"), ["k", "n"]).collect())
    assert found(("b", 1), ("b", 1), (None, 1)) == [2]
    assert found(("b", 2), ("c", 1)) == [3]
    assert found() == []


def test_history_intervals_never_overlap(spark, small):
    from tessera.plans import versions

    for row in versions.version_history(spark, small).collect():
        h = row["history"]
        assert all(a["valid_to"] == b["valid_from"] for a, b in zip(h, h[1:]))
        assert all(a["version"] != b["version"] for a, b in zip(h, h[1:]))
        assert h[-1]["valid_to"] is None


def test_read_hourly_logs_skips_missing_folders(spark, scratch):
    folder = f"{scratch}/logs/2024/03/01/05"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.tsv", "w") as f:
        f.write("Telemetry\t2024-03-01T05:00:00+0000\tApp\tS\t1\t{ 'Name': 'X', 'Note': \"quoted\" }\n")
    got = tm.read_hourly_logs(spark, f"{scratch}/logs", [dt.datetime(2024, 3, 1, 5), dt.datetime(2024, 3, 1, 6)])
    rows = got.collect()
    assert len(rows) == 1 and rows[0]["body_message"].endswith('"quoted" }')
    assert rows[0]["file_path"].endswith("2024/03/01/05/a.tsv")
    assert tm.read_hourly_logs(spark, f"{scratch}/logs", [dt.datetime(2024, 3, 2, 0)]).count() == 0


def test_backfill_resumes_without_duplicating_hours(spark, small):
    from tessera.plans import telemetry
    from tessera.operators import telemetry as tm

    start = dt.datetime(2024, 3, 1, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 2, 23, tzinfo=dt.timezone.utc)
    first = telemetry.bronze_backfill_job(spark, small, start, end, days_per_step=1)
    counts = first.groupBy("p_ingest_date_utc", "p_ingest_hour_utc").count().collect()
    again = telemetry.bronze_backfill_job(spark, small, start, end, days_per_step=1)
    assert sorted(map(tuple, again.groupBy("p_ingest_date_utc", "p_ingest_hour_utc").count().collect())) == \
        sorted(map(tuple, counts))
    assert {r["p_ingest_hour_utc"] for r in again.collect()} == set(range(24))
    markers = again.where(F.col("category") == "EMPTY_HOUR")
    assert markers.groupBy("p_ingest_date_utc", "p_ingest_hour_utc").count().where("count > 1").count() == 0
    assert tm.BRONZE_COLUMNS == first.columns


def test_backfill_parses_lines_once_for_all_steps(spark, small, scratch, monkeypatch):
    from tessera.operators import telemetry as tm
    from tessera.plans import telemetry

    calls, parse = [], tm.telemetry_bronze
    monkeypatch.setattr(tm, "telemetry_bronze", lambda rows: calls.append(1) or parse(rows))
    spark.read.parquet(f"{small}/log_lines.parquet").limit(20).write.parquet(f"{scratch}/log_lines.parquet")
    start = dt.datetime(2024, 3, 1, 5, tzinfo=dt.timezone.utc)
    hours = telemetry.bronze_backfill_job(spark, scratch, start, start + dt.timedelta(hours=47), days_per_step=1)
    assert len(calls) == 1 and hours.select("p_ingest_date_utc", "p_ingest_hour_utc").distinct().count() == 48


def test_finished_backfill_takes_lines_delivered_later(spark, small, scratch):
    from tessera.plans import telemetry
    from tessera.plans.telemetry.specs import BRONZE

    hour = dt.datetime(2024, 3, 1, 0, tzinfo=dt.timezone.utc)
    lines = spark.read.parquet(f"{small}/log_lines.parquet").where("file_path like 'service-logs/2024/03/01/%'").limit(40).persist()
    load = lambda: telemetry.bronze_backfill_job(spark, scratch, hour, hour + dt.timedelta(hours=23)).where("category <> 'EMPTY_HOUR'")
    lines.limit(10).write.parquet(f"{scratch}/log_lines.parquet")
    before = load().count()
    lines.write.mode("append").parquet(f"{scratch}/log_lines.parquet")
    after = load()
    assert before == 10 and after.count() == 50
    named = tables.ensure_table(spark, BRONZE, telemetry._loc(spark, scratch, BRONZE))
    assert spark.table(named).where("category <> 'EMPTY_HOUR'").count() == 50
