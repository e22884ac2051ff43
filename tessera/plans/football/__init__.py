"""Football jobs: stored API answers -> raw tables -> dimensions -> participation fact.

Each query takes ``(spark, source_dir)`` and reads ``api_responses.parquet``.
Whole jobs publish their tables under the session warehouse (see
``tessera.session.lake_root``); the others return a DataFrame only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import football as fb
from tessera.operators import quality
from tessera.plans import table_path
from tessera.plans.football.specs import (COMPETITION_DIM, FACT, LANDING, RAW_COMPETITIONS,
                                          RAW_COMPETITIONS_TEAMS, RAW_TEAMS, TEAM_DIM, TEAM_UPSERT)
from tessera.session import lake_root, materialize, run_id, use_utc
from tessera.sources import api, tables

# Ids checked after each raw load: the ingest fails when any is missing.
PROBE_COMPETITIONS = (2000, 2001)
PROBE_TEAMS = (1, 2)
# Default cutoff between the stored snapshot and later fetches for incremental team loads.
TEAM_CUTOFF = "2024-03-05T00:00:00Z"
SAMPLE_ROWS = 20
COMPACT_ROWS_PER_FILE = 500


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return api.read_responses(spark, table_path(source_dir, "api_responses"))


def _newest(spark: SparkSession, source_dir: str, endpoint: str) -> DataFrame:
    return api.latest_usable(_responses(spark, source_dir), endpoint)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _loc(spark: SparkSession, source_dir: str, spec: tables.TableSpec) -> str:
    return f"{lake_root(spark, source_dir)}/{spec.name.replace('.', '/')}"


# ---------------------------------------------------------------- landing

def latest_responses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every raw answer unmodified, report unusable ones, return the newest usable per key."""
    responses = _responses(spark, source_dir)
    lake = lake_root(spark, source_dir)
    tables.overwrite_table(responses, LANDING, f"{lake}/football/landing/api_responses")
    landed = tables.read_table(spark, LANDING, f"{lake}/football/landing/api_responses")
    api.unusable_answers(landed).write.mode("overwrite").parquet(f"{lake}/football/reports/unusable_responses")
    return api.latest_usable_summary(landed)


def unusable_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored answers that cannot be used (cut off, not an object, or no entity), with the reason."""
    return api.unusable_answers(_responses(spark, source_dir))


def competition_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competition ids whose rosters must be loaded."""
    comps = fb.flatten_competitions(_newest(spark, source_dir, api.COMPETITIONS))
    return fb.competition_ids(comps)


# ---------------------------------------------------------------- raw ingests

def _probe_check(df: DataFrame, column: str, probes: Sequence[int], what: str) -> None:
    found = quality.select_probe_rows(df, [{column: p} for p in probes]).select(column).distinct()
    expected = df.sparkSession.createDataFrame([(p,) for p in probes], f"{column} bigint")
    missing = expected.join(found, on=column, how="left_anti")
    quality.fail_if_any(missing, f"{what}: probe rows missing")


def _column_check(spark: SparkSession, df: DataFrame, spec: tables.TableSpec) -> None:
    report = quality.check_columns(spark, df, spec.columns)
    quality.fail_if_any(report.where(~F.col("matches")), f"{spec.name}: column names or order differ")


def raw_competitions_job(spark: SparkSession, source_dir: str, at: dt.datetime | None = None,
                         probes: Sequence[int] = PROBE_COMPETITIONS) -> DataFrame:
    """Competitions listing -> 28-column raw table, overwritten, compacted and checked."""
    at = at or _now()
    rows = fb.flatten_competitions(_newest(spark, source_dir, api.COMPETITIONS)) \
             .withColumn("etl_timestamp_utc", F.lit(at).cast("timestamp"))
    rows = RAW_COMPETITIONS.conform(rows)
    _column_check(spark, rows, RAW_COMPETITIONS)
    location = _loc(spark, source_dir, RAW_COMPETITIONS)
    tables.ensure_table(spark, RAW_COMPETITIONS, location)
    tables.overwrite_table(rows.hint("rebalance", *RAW_COMPETITIONS.partition_by), RAW_COMPETITIONS, location)
    table = tables.read_table(spark, RAW_COMPETITIONS, location)
    _probe_check(table, "competition_id", probes, RAW_COMPETITIONS.name)
    return table


def raw_teams_job(spark: SparkSession, source_dir: str, at: dt.datetime | None = None,
                  probes: Sequence[int] = PROBE_TEAMS) -> DataFrame:
    """Team pages -> 12-column raw table, overwritten, compacted and checked."""
    at = at or _now()
    rows = fb.flatten_teams(_newest(spark, source_dir, api.TEAMS)) \
             .withColumn("etl_timestamp_utc", F.lit(at).cast("timestamp"))
    rows = RAW_TEAMS.conform(rows)
    _column_check(spark, rows, RAW_TEAMS)
    location = _loc(spark, source_dir, RAW_TEAMS)
    tables.ensure_table(spark, RAW_TEAMS, location)
    tables.overwrite_table(rows.hint("rebalance"), RAW_TEAMS, location)
    table = tables.read_table(spark, RAW_TEAMS, location)
    _probe_check(table, "team_id", probes, RAW_TEAMS.name)
    return table


def raw_competitions_teams_job(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Each competition's newest roster -> membership table, replacing only that competition's partition.

    A roster with no matching teams clears its partition; rerunning with the
    same answers leaves the table as it was.
    """
    at = at or _now()
    rosters = _newest(spark, source_dir, api.ROSTERS)
    rows = fb.assemble_membership(rosters).withColumn("etl_timestamp_utc", F.lit(at).cast("timestamp"))
    rows = RAW_COMPETITIONS_TEAMS.conform(rows)
    _column_check(spark, rows, RAW_COMPETITIONS_TEAMS)
    # the rows feed the range check, the write and the emptied-partition check: parse the answers once
    rows = materialize(rows)
    loaded = rosters.select(api.parsed(F.col("body"), api.ROSTERS)["competition"]["id"].alias("competition_id")) \
                    .where(F.col("competition_id").isNotNull())
    location = _loc(spark, source_dir, RAW_COMPETITIONS_TEAMS)
    tables.ensure_table(spark, RAW_COMPETITIONS_TEAMS, location)
    tables.replace_partitions(spark, rows.hint("rebalance", "competition_id"), RAW_COMPETITIONS_TEAMS,
                              location, keys=loaded)
    return tables.read_table(spark, RAW_COMPETITIONS_TEAMS, location)


# ---------------------------------------------------------------- roster views

def roster_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.explode_roster_teams(_newest(spark, source_dir, api.ROSTERS))


def team_running_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.explode_running_competitions(_newest(spark, source_dir, api.ROSTERS))


def team_coaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.flatten_coaches(_newest(spark, source_dir, api.ROSTERS))


def roster_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.flatten_seasons(_newest(spark, source_dir, api.ROSTERS))


# ---------------------------------------------------------------- dimensions

def _publish_dimension(spark: SparkSession, source_dir: str, dim: DataFrame, spec: tables.TableSpec) -> DataFrame:
    def checks(staged: DataFrame) -> None:
        _column_check(spark, staged, spec)

    tables.ensure_table(spark, spec, _loc(spark, source_dir, spec))
    return tables.stage_check_publish(spark, dim, spec, _loc(spark, source_dir, spec), checks)


def dim_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct team attributes, computed and checked before the table is replaced."""
    dim = fb.dim_teams(fb.flatten_teams(_newest(spark, source_dir, api.TEAMS)))
    return _publish_dimension(spark, source_dir, dim, TEAM_DIM)


def dim_competitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct competition attributes, partitioned by competition type."""
    dim = fb.dim_competitions(fb.flatten_competitions(_newest(spark, source_dir, api.COMPETITIONS)))
    return _publish_dimension(spark, source_dir, dim, COMPETITION_DIM)


def dim_team_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team ids present under more than one set of attributes."""
    return fb.team_key_conflicts(fb.dim_teams(fb.flatten_teams(_newest(spark, source_dir, api.TEAMS))))


# ---------------------------------------------------------------- fact

def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    responses = _responses(spark, source_dir)
    membership = fb.assemble_membership(api.latest_usable(responses, api.ROSTERS))
    comps = fb.flatten_competitions(api.latest_usable(responses, api.COMPETITIONS))
    teams = fb.flatten_teams(api.latest_usable(responses, api.TEAMS))
    return fb.participation_base(membership, comps, teams)


def participation_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return _base(spark, source_dir)


def team_season_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.team_metrics(_base(spark, source_dir))


def competition_season_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.season_metrics(_base(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.participation_fact(_base(spark, source_dir))


def fact_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    v = fb.fact_violations(_fact(spark, source_dir))
    return v.select("competition_id", "season_id", "matchday", "team_id", "team_name", "first_match_date",
                    "last_match_date", "violations")


def fact_violation_sample(spark: SparkSession, source_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first n offending fact rows, ordered by key, for debugging a failed load."""
    v = fb.fact_violations(_fact(spark, source_dir))
    order = [F.col(c).asc_nulls_first() for c in ("competition_id", "season_id", "team_id", "matchday",
                                                  "team_name")]
    return quality.sample_violations(v, order, n).select(
        "competition_id", "season_id", "team_id", "matchday", "team_name", "violations")


def _fact_checks(staged: DataFrame) -> None:
    gaps = fb.sequence_gaps(staged, ["competition_id", "season_id", "team_id"], "matchday")
    quality.fail_if_any(gaps, "matchday gaps in the participation fact", SAMPLE_ROWS)
    quality.fail_if_any(fb.fact_violations(staged), "participation fact rule violations", SAMPLE_ROWS)


def participation_fact_job(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Build, check and publish the 15-column fact; any violation fails the run.

    On failure the error shows up to 20 offending rows and the published
    table keeps its previous rows. ``fact`` may pass rows already built.
    """
    location = _loc(spark, source_dir, FACT)
    tables.ensure_table(spark, FACT, location)
    rows = fact if fact is not None else _fact(spark, source_dir)
    return tables.stage_check_publish(spark, rows, FACT, location, _fact_checks)


def participation_fact_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the fact job; when a check fails, keep the published table and return the checked candidate.

    The candidate rows are exactly what the job would publish (built once
    and checkpointed); the failure and its sample are written to a report
    table next to the fact.
    """
    fact = materialize(_fact(spark, source_dir))
    try:
        return participation_fact_job(spark, source_dir, fact)
    except quality.QualityError as err:
        lake = lake_root(spark, source_dir)
        spark.createDataFrame([(str(err),)], "failure string").write.mode("overwrite") \
             .parquet(f"{lake}/football/reports/fact_check_failure")
        return fact


# ---------------------------------------------------------------- history and checks

def participation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return fb.participation_history(api.usable_answers(_responses(spark, source_dir), api.ROSTERS))


def matchday_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = participation_history(spark, source_dir)
    return fb.sequence_gaps(hist, ["competition_id", "season_id", "team_id"], "matchday")


def orphan_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    responses = _responses(spark, source_dir)
    membership = fb.assemble_membership(api.latest_usable(responses, api.ROSTERS))
    comps = fb.flatten_competitions(api.latest_usable(responses, api.COMPETITIONS))
    teams = fb.flatten_teams(api.latest_usable(responses, api.TEAMS))
    return fb.orphan_memberships(membership, comps, teams)


def competition_team_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams that a roster lists but that don't claim its competition, and the other way round."""
    return fb.membership_conflicts(_newest(spark, source_dir, api.ROSTERS))


def column_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against produced column order for the three raw tables; types are not compared."""
    responses = _responses(spark, source_dir)
    at = F.lit(_now()).cast("timestamp")
    produced = {
        RAW_COMPETITIONS.name: fb.flatten_competitions(api.latest_usable(responses, api.COMPETITIONS))
                                 .withColumn("etl_timestamp_utc", at),
        RAW_TEAMS.name: fb.flatten_teams(api.latest_usable(responses, api.TEAMS)).withColumn("etl_timestamp_utc", at),
        RAW_COMPETITIONS_TEAMS.name: fb.assemble_membership(api.latest_usable(responses, api.ROSTERS))
                                       .withColumn("etl_timestamp_utc", at),
    }
    specs = {s.name: s for s in (RAW_COMPETITIONS, RAW_TEAMS, RAW_COMPETITIONS_TEAMS)}
    reports = [quality.check_columns(spark, df, specs[name].columns).withColumn("table_name", F.lit(name))
               for name, df in produced.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "position", "expected", "actual", "matches")


# ---------------------------------------------------------------- incremental team loads

def _team_rows(answers: DataFrame) -> DataFrame:
    return fb.flatten_teams(answers, keep_fetch=True)


def changed_teams(spark: SparkSession, source_dir: str, cutoff: str = TEAM_CUTOFF) -> DataFrame:
    """Teams new or updated in the current pages compared with the snapshot at ``cutoff``."""
    responses = _responses(spark, source_dir)
    cut = F.lit(cutoff).cast("timestamp")
    snapshot = _team_rows(api.latest_usable(responses, api.TEAMS, fetched_before=cut))
    current = _team_rows(api.latest_usable(responses, api.TEAMS))
    changed = tables.changed_rows(snapshot, current, ["team_id"], ["team_last_updated"])
    return changed.select("team_id", "team_name", "team_last_updated", "change").distinct()


def _upsert_order() -> list:
    return [F.col("fetched_at").desc(), F.col("team_last_updated").desc_nulls_last(), F.col("team_name").asc()]


def upsert_teams_job(spark: SparkSession, source_dir: str, cutoff: str = TEAM_CUTOFF) -> DataFrame:
    """Build the team table as it stood at ``cutoff``, then merge every later fetch into it.

    The table is partitioned by a hash bucket of team_id; a merge rewrites
    only the buckets that received changes, so rerunning it changes nothing.
    """
    responses = _responses(spark, source_dir)
    cut = F.lit(cutoff).cast("timestamp")
    location = f"{_loc(spark, source_dir, TEAM_UPSERT)}/{run_id()}"
    target = _team_rows(api.latest_usable(responses, api.TEAMS, fetched_before=cut))
    start = tables.newest_per_key(target, ["team_id"], _upsert_order())
    tables.overwrite_table(_bucketed(start), TEAM_UPSERT, location)
    changes = _team_rows(api.usable_answers(responses, api.TEAMS).where(F.col("fetched_at") > cut))
    merge_teams(spark, changes, location)
    return tables.read_table(spark, TEAM_UPSERT, location).drop("team_bucket")


TEAM_BUCKETS = 64


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("team_bucket", F.coalesce(F.pmod(F.col("team_id"), F.lit(TEAM_BUCKETS)), F.lit(-1))
                         .cast("int"))


def merge_teams(spark: SparkSession, changes: DataFrame, location: str) -> None:
    """Merge changed team rows into the table at ``location``; the newest row per team wins.

    Only the team buckets that receive changes are rewritten.
    """
    incoming = _bucketed(changes.select("team_id", "team_name", "team_last_updated", "fetched_at"))
    tables.upsert(spark, TEAM_UPSERT, location, incoming, ["team_id"], _upsert_order())


# ---------------------------------------------------------------- maintenance

def compact_landing_job(spark: SparkSession, source_dir: str, rows_per_file: int = COMPACT_ROWS_PER_FILE) -> DataFrame:
    """Land the answers, then rewrite them into fewer files of at most ``rows_per_file`` rows.

    The compacted copy is written to a new folder and the catalog table is
    pointed at it in one step, so readers see the old or the new files.
    """
    responses = _responses(spark, source_dir)
    base = _loc(spark, source_dir, LANDING)
    first = f"{base}/{run_id()}"
    tables.overwrite_table(responses, LANDING, first)
    tables.point_table(spark, LANDING, first)
    return tables.compact_table(spark, LANDING, first, f"{base}/{run_id()}", rows_per_file)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three raw ingests, both dimensions and the fact in order; stop at the first failure.

    Returns one row per step: its table, row count and status (ok, failed
    with the reason, or skipped after a failure).
    """
    at = _now()
    steps = [
        ("raw_competitions", lambda: raw_competitions_job(spark, source_dir, at)),
        ("raw_teams", lambda: raw_teams_job(spark, source_dir, at)),
        ("raw_competitions_teams", lambda: raw_competitions_teams_job(spark, source_dir, at)),
        ("dim_teams", lambda: dim_teams_job(spark, source_dir)),
        ("dim_competitions", lambda: dim_competitions_job(spark, source_dir)),
        ("fact_team_participation", lambda: participation_fact_job(spark, source_dir)),
    ]
    results, failed = [], False
    for name, step in steps:
        if failed:
            results.append((name, None, "skipped"))
            continue
        try:
            results.append((name, step().count(), "ok"))
        except Exception as err:
            failed = True
            results.append((name, None, f"failed: {err}"))
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("status", T.StringType())])
    return spark.createDataFrame(results, schema)
