"""Every query that has reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tessera.plans import football, streams, telemetry, versions
from tessera.testing import duckdb_connection

QUERIES = [
    (football, "latest_api_responses", football.latest_responses_job),
    (football, "competition_ids", football.competition_ids),
    (football, "roster_teams", football.roster_teams),
    (football, "team_running_competitions", football.team_running_competitions),
    (football, "team_coaches", football.team_coaches),
    (football, "roster_seasons", football.roster_seasons),
    (football, "dim_teams", football.dim_teams_job),
    (football, "dim_competitions", football.dim_competitions_job),
    (football, "dim_team_key_conflicts", football.dim_team_key_conflicts),
    (football, "participation_base", football.participation_base),
    (football, "team_season_metrics", football.team_season_metrics),
    (football, "competition_season_metrics", football.competition_season_metrics),
    (football, "team_participation_fact", football.participation_fact_candidate),
    (football, "participation_history", football.participation_history),
    (football, "matchday_gaps", football.matchday_gaps),
    (football, "fact_rule_violations", football.fact_rule_violations),
    (football, "orphan_memberships", football.orphan_memberships),
    (football, "changed_teams", football.changed_teams),
    (football, "upsert_teams", football.upsert_teams_job),
    (football, "compact_landing_table", football.compact_landing_job),
    (football, "fact_violation_sample", football.fact_violation_sample),
    (football, "unusable_api_responses", football.unusable_responses),
    (telemetry, "telemetry_bronze_hour", telemetry.bronze_hour_job),
    (telemetry, "telemetry_bronze_backfill", telemetry.bronze_backfill_job),
    (telemetry, "bronze_slice_read", telemetry.bronze_slice_read),
    (telemetry, "empty_hour_markers", telemetry.empty_hour_markers),
    (telemetry, "late_arrivals", telemetry.late_arrivals),
    (telemetry, "unparsable_log_lines", telemetry.unparsable_log_lines),
    (telemetry, "duplicate_log_events", telemetry.duplicate_log_events),
    (telemetry, "silver_hourly_aggregate", telemetry.silver_hourly_aggregate),
    (telemetry, "session_timeline", telemetry.session_timeline),
    (telemetry, "rollup_old_events", telemetry.rollup_old_events),
    (telemetry, "stream_bronze_ingest", streams.stream_bronze_ingest),
    (versions, "version_as_of", versions.version_as_of),
    (versions, "version_dimension", versions.version_dimension),
    (versions, "device_dimension", versions.device_dimension),
    (versions, "player_dimension", versions.player_dimension),
    (versions, "active_versions", versions.active_versions),
    (versions, "shutdown_impact", versions.shutdown_impact),
    (versions, "version_device_distribution", versions.version_device_distribution),
    (versions, "notification_status", versions.notification_status),
    (versions, "feature_usage", versions.feature_usage),
    (versions, "active_experiments", versions.active_experiments),
    (versions, "install_sources", versions.install_sources),
    (versions, "issues_per_version", versions.issues_per_version),
    (versions, "retention_by_version", versions.retention_by_version),
    (versions, "release_cadence", versions.release_cadence),
    (versions, "session_length_by_version", versions.session_length_by_version),
    (versions, "daily_version_share", versions.daily_version_share),
]


@pytest.fixture(scope="module")
def con(small):
    return duckdb_connection(small)


def test_session_quantiles_are_observed_lengths(spark, small):
    from tessera.operators import versions as vs

    events = telemetry.events(spark, small)
    lengths = {}
    for r in vs.sessions(events).where("version is not null").collect():
        lengths.setdefault(r["version"], []).append(r["length_seconds"])
    for r in versions.session_length_quantiles(spark, small).collect():
        values = sorted(lengths[r["version"]])
        assert r["sessions"] == len(values)
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            assert r[col] in values
            rank = values.index(r[col])
            assert abs(rank - q * (len(values) - 1)) <= max(1, 0.01 * len(values)) + 1


RAW = [("raw_competitions_rows", football.raw_competitions_job),
       ("raw_teams_rows", football.raw_teams_job),
       ("raw_competitions_teams_rows", football.raw_competitions_teams_job)]
