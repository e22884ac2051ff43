"""Declared football tables: column order, types, comments and partitioning."""

from __future__ import annotations

from pyspark.sql import types as T

from tessera.sources.api import RESPONSE_SCHEMA
from tessera.sources.tables import TableSpec

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


RAW_COMPETITIONS = TableSpec(
    name="football.raw_competitions",
    schema=_schema([
        ("competition_id", L), ("area_id", L), ("area_name", S), ("area_code", S), ("area_flag", S),
        ("competition_name", S), ("competition_code", S), ("competition_type", S), ("competition_emblem", S),
        ("competition_plan", S), ("season_id", L), ("season_start_date", D), ("season_end_date", D),
        ("season_current_matchday", I), ("winner_id", L), ("winner_name", S), ("winner_short_name", S),
        ("winner_tla", S), ("winner_crest", S), ("winner_address", S), ("winner_website", S),
        ("winner_founded", I), ("winner_club_colors", S), ("winner_venue", S), ("winner_last_updated", TS),
        ("number_of_available_seasons", I), ("last_updated", TS), ("etl_timestamp_utc", TS)]),
    partition_by=("season_start_date",),
    comment="Competitions with their current season, one row per listed competition",
    comments={"competition_id": "competition id", "area_id": "area (country) id", "season_id": "current season id",
              "season_start_date": "first day of the current season",
              "season_end_date": "last day of the current season",
              "winner_id": "club that won the current season, if decided",
              "last_updated": "when the source last changed the competition",
              "etl_timestamp_utc": "load instant of the run that wrote the row"},
)

RAW_TEAMS = TableSpec(
    name="football.raw_teams",
    schema=_schema([
        ("team_id", L), ("team_name", S), ("team_short_name", S), ("team_tla", S), ("team_crest", S),
        ("team_address", S), ("team_website", S), ("team_founded", I), ("team_club_colors", S),
        ("team_venue", S), ("team_last_updated", TS), ("etl_timestamp_utc", TS)]),
    comment="Clubs from the team pages, one row per listed club",
    comments={"team_id": "club id", "team_name": "club name as listed", "team_tla": "three-letter code",
              "team_last_updated": "when the source last changed the club",
              "etl_timestamp_utc": "load instant of the run that wrote the row"},
)

RAW_COMPETITIONS_TEAMS = TableSpec(
    name="football.raw_competitions_teams",
    schema=_schema([
        ("season_id", L), ("team_id", L), ("team_name", S), ("short_name", S), ("team_tla", S), ("crest", S),
        ("address", S), ("website", S), ("founded", I), ("club_colors", S), ("venue", S), ("coach_name", S),
        ("coach_nationality", S), ("last_updated", TS), ("competition_id", L), ("competition_name", S),
        ("competition_code", S), ("competition_type", S), ("competition_emblem", S), ("coach_id", L),
        ("coach_first_name", S), ("coach_last_name", S), ("coach_dob", S), ("contract_start", S),
        ("contract_until", S), ("season_start_date", TS), ("season_end_date", TS), ("current_matchday", I),
        ("season_winner", S), ("etl_timestamp_utc", TS)]),
    partition_by=("competition_id",),
    comment="Teams taking part in each competition's current season, from the newest roster",
    comments={"competition_id": "competition the roster belongs to", "current_matchday": "matchday at fetch time",
              "season_winner": "JSON text of the season winner, if any",
              "contract_start": "coach contract start, yyyy-MM", "contract_until": "coach contract end, yyyy-MM"},
)

TEAM_DIM = TableSpec(
    name="football.dim_teams",
    schema=_schema([("team_id", L), ("team_name", S), ("team_short_name", S), ("team_tla", S), ("team_crest", S),
                    ("team_address", S), ("team_website", S), ("team_founded", I), ("team_club_colors", S),
                    ("team_venue", S)]),
    comment="Distinct team attributes",
)

COMPETITION_DIM = TableSpec(
    name="football.dim_competitions",
    schema=_schema([("competition_id", L), ("competition_name", S), ("competition_code", S),
                    ("competition_type", S), ("area_id", L), ("area_name", S), ("area_code", S),
                    ("area_flag", S)]),
    partition_by=("competition_type",),
    comment="Distinct competition and area attributes",
)

FACT = TableSpec(
    name="football.fact_team_participation_timeseries",
    schema=_schema([("competition_id", L), ("competition_name", S), ("season_id", L), ("matchday", I),
                    ("team_id", L), ("team_name", S), ("coach_name", S), ("coach_nationality", S), ("venue", S),
                    ("total_matchdays", I), ("total_participations", I), ("unique_venues", I),
                    ("total_teams", I), ("first_match_date", D), ("last_match_date", D)]),
    partition_by=("competition_id", "season_id"),
    comment="Team participation per competition, season and matchday with team and season totals",
    comments={"total_matchdays": "distinct matchdays of the team in the season",
              "total_participations": "rows of the team in the season",
              "unique_venues": "distinct venues of the team in the season",
              "total_teams": "distinct teams in the competition season",
              "first_match_date": "greatest season start date of the competition season",
              "last_match_date": "greatest season end date of the competition season"},
)

TEAM_UPSERT = TableSpec(
    name="football.teams_current",
    schema=_schema([("team_id", L), ("team_name", S), ("team_last_updated", TS), ("fetched_at", TS),
                    ("team_bucket", I)]),
    partition_by=("team_bucket",),
    comment="Newest known row per team, merged from incremental fetches",
)

LANDING = TableSpec(
    name="football.landing_api_responses",
    schema=RESPONSE_SCHEMA,
    partition_by=("endpoint",),
    comment="Every stored API answer exactly as received",
)

ANSWER_FILES = TableSpec(
    name="football.landing_answer_files",
    schema=_schema([("file_name", S), ("request_key", L), ("fetched_at", TS), ("body", S), ("endpoint", S), ("fetched_on", D)]),
    partition_by=("endpoint", "fetched_on"),
    comment="Every saved answer file with its whole text, unmodified",
)
