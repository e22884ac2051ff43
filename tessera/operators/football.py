"""Football answers -> raw tables -> dimensions and the team participation fact.

The flatteners take the newest usable answers (``request_key``, ``fetched_at``,
``body``) and return typed, renamed columns. A roster carries its season and
competition on every team row, so membership needs no self-joins: teams are
exploded once and their running competitions a second time, keeping the
parent fields as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quality import with_rule_violations
from tessera.sources.api import COMPETITIONS, ROSTERS, TEAMS, entity_rows, parsed


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or ``+00:00`` -> UTC timestamp; null when unparsable."""
    return F.try_to_timestamp(text)


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text -> date; null when unparsable."""
    return F.try_to_date(text, "yyyy-MM-dd")


def midnight_utc(text: Column) -> Column:
    """``yyyy-MM-dd`` text -> timestamp at midnight UTC; null when unparsable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd Z"))


def flatten_competitions(answers: DataFrame) -> DataFrame:
    """28 columns per competition, current season and its winner (without the load time)."""
    e = entity_rows(answers, COMPETITIONS, "competitions")
    c, s, w = F.col("e"), F.col("e.currentSeason"), F.col("e.currentSeason.winner")
    return e.select(
        c["id"].alias("competition_id"), c["area"]["id"].alias("area_id"), c["area"]["name"].alias("area_name"),
        c["area"]["code"].alias("area_code"), c["area"]["flag"].alias("area_flag"),
        c["name"].alias("competition_name"), c["code"].alias("competition_code"),
        c["type"].alias("competition_type"), c["emblem"].alias("competition_emblem"),
        c["plan"].alias("competition_plan"), s["id"].alias("season_id"),
        iso_date(s["startDate"]).alias("season_start_date"), iso_date(s["endDate"]).alias("season_end_date"),
        s["currentMatchday"].alias("season_current_matchday"),
        w["id"].alias("winner_id"), w["name"].alias("winner_name"), w["shortName"].alias("winner_short_name"),
        w["tla"].alias("winner_tla"), w["crest"].alias("winner_crest"), w["address"].alias("winner_address"),
        w["website"].alias("winner_website"), w["founded"].alias("winner_founded"),
        w["clubColors"].alias("winner_club_colors"), w["venue"].alias("winner_venue"),
        iso_timestamp(w["lastUpdated"]).alias("winner_last_updated"),
        c["numberOfAvailableSeasons"].alias("number_of_available_seasons"),
        iso_timestamp(c["lastUpdated"]).alias("last_updated"))


def flatten_teams(answers: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Team pages -> team_* columns (11 of the 12; the load time is added on write)."""
    e = entity_rows(answers, TEAMS, "teams")
    t = F.col("e")
    extra = [F.col("fetched_at")] if keep_fetch else []
    return e.select(
        t["id"].alias("team_id"), t["name"].alias("team_name"), t["shortName"].alias("team_short_name"),
        t["tla"].alias("team_tla"), t["crest"].alias("team_crest"), t["address"].alias("team_address"),
        t["website"].alias("team_website"), t["founded"].alias("team_founded"),
        t["clubColors"].alias("team_club_colors"), t["venue"].alias("team_venue"),
        iso_timestamp(t["lastUpdated"]).alias("team_last_updated"), *extra)


def roster_team_rows(answers: DataFrame) -> DataFrame:
    """One row per listed team of each roster, with the roster's competition and season.

    ``pos`` is the team's position in the roster's array.
    """
    doc = parsed(F.col("body"), ROSTERS)
    return (answers.select("request_key", "fetched_at", doc.alias("doc"))
                   .select("request_key", "fetched_at", F.col("doc.competition").alias("competition"),
                           F.col("doc.season").alias("season"),
                           F.posexplode(F.col("doc.teams")).alias("pos", "t")))


def explode_roster_teams(answers: DataFrame) -> DataFrame:
    """Club fields of each listed team; a null or empty array gives no rows."""
    t = F.col("t")
    return roster_team_rows(answers).select(
        "request_key", t["id"].alias("team_id"), t["name"].alias("team_name"),
        t["shortName"].alias("short_name"), t["tla"].alias("tla"), t["crest"].alias("crest"),
        t["address"].alias("address"), t["website"].alias("website"), t["founded"].alias("founded"),
        t["clubColors"].alias("club_colors"), t["venue"].alias("venue"),
        iso_timestamp(t["lastUpdated"]).alias("last_updated"))


def explode_running_competitions(answers: DataFrame) -> DataFrame:
    """One row per team and competition it currently plays in."""
    rows = roster_team_rows(answers).select("request_key", F.col("t.id").alias("team_id"),
                                            F.explode("t.runningCompetitions").alias("rc"))
    return rows.select("request_key", "team_id", F.col("rc.id").alias("competition_id"),
                       F.col("rc.name").alias("competition_name"), F.col("rc.code").alias("competition_code"),
                       F.col("rc.type").alias("competition_type"), F.col("rc.emblem").alias("competition_emblem"))


def membership_conflicts(answers: DataFrame) -> DataFrame:
    """Pairs of competition and team of which only one side knows the other.

    ``roster_only``: a roster of the competition lists the team, whose running
    competitions never include it. ``running_only``: the team claims the competition
    (in the rosters named by ``claimed_in``), but no roster of it lists the team.
    Competitions without a roster are left out; an empty roster counts. Null ids are ignored.
    """
    pair, own = ["competition_id", "team_id"], F.col("competition.id")
    rows = roster_team_rows(answers).where("t.id is not null")
    known = answers.select(parsed(F.col("body"), ROSTERS)["competition"]["id"].alias("competition_id")).distinct()
    rostered = rows.select(own.alias("competition_id"), F.col("t.id").alias("team_id")).distinct().withColumn("rostered", F.lit(True))
    claims = (rows.select(own.alias("roster"), F.col("t.id").alias("team_id"), F.explode("t.runningCompetitions.id").alias("competition_id"))
              .groupBy(*pair).agg(F.array_sort(F.collect_set("roster")).alias("claimed_in")))
    return (rostered.join(claims, pair, "full_outer").where("rostered is null or claimed_in is null").join(known, "competition_id", "left_semi")
            .select(*pair, F.when(F.col("rostered"), "roster_only").otherwise("running_only").alias("conflict"),
                    F.coalesce("claimed_in", F.array().cast("array<bigint>")).alias("claimed_in")))


def flatten_coaches(answers: DataFrame) -> DataFrame:
    """Coach and contract fields per listed team; a missing coach gives nulls, not a missing row."""
    c = F.col("t.coach")
    return roster_team_rows(answers).select(
        "request_key", F.col("t.id").alias("team_id"), c["id"].alias("coach_id"),
        c["firstName"].alias("coach_first_name"), c["lastName"].alias("coach_last_name"),
        c["name"].alias("coach_name"), c["dateOfBirth"].alias("coach_dob"),
        c["nationality"].alias("coach_nationality"), c["contract"]["start"].alias("contract_start"),
        c["contract"]["until"].alias("contract_until"))


def flatten_seasons(answers: DataFrame) -> DataFrame:
    """The season block of each roster."""
    s = parsed(F.col("body"), ROSTERS)["season"]
    return answers.select("request_key", s["id"].alias("season_id"),
                          midnight_utc(s["startDate"]).alias("season_start_date"),
                          midnight_utc(s["endDate"]).alias("season_end_date"),
                          s["currentMatchday"].alias("current_matchday"), s["winner"].alias("season_winner"))


def membership_rows(answers: DataFrame) -> DataFrame:
    """Listed teams whose running competitions include the roster's own competition.

    One row per team element and matching running-competition element; a
    team listed twice gives two rows, a team lacking the competition none.
    Columns keep the team, coach, season and competition fields plus
    ``request_key``, ``fetched_at`` and the team's position ``pos``.
    """
    rows = roster_team_rows(answers).select("*", F.explode("t.runningCompetitions").alias("rc"))
    return rows.where(F.col("rc.id") == F.col("competition.id"))


def assemble_membership(answers: DataFrame) -> DataFrame:
    """The 30-column membership table without the load time (29 columns)."""
    t, c, s, rc = F.col("t"), F.col("t.coach"), F.col("season"), F.col("rc")
    return membership_rows(answers).select(
        s["id"].alias("season_id"), t["id"].alias("team_id"), t["name"].alias("team_name"),
        t["shortName"].alias("short_name"), t["tla"].alias("team_tla"), t["crest"].alias("crest"),
        t["address"].alias("address"), t["website"].alias("website"), t["founded"].alias("founded"),
        t["clubColors"].alias("club_colors"), t["venue"].alias("venue"), c["name"].alias("coach_name"),
        c["nationality"].alias("coach_nationality"), iso_timestamp(t["lastUpdated"]).alias("last_updated"),
        rc["id"].alias("competition_id"), rc["name"].alias("competition_name"),
        rc["code"].alias("competition_code"), rc["type"].alias("competition_type"),
        rc["emblem"].alias("competition_emblem"), c["id"].alias("coach_id"),
        c["firstName"].alias("coach_first_name"), c["lastName"].alias("coach_last_name"),
        c["dateOfBirth"].alias("coach_dob"), c["contract"]["start"].alias("contract_start"),
        c["contract"]["until"].alias("contract_until"), midnight_utc(s["startDate"]).alias("season_start_date"),
        midnight_utc(s["endDate"]).alias("season_end_date"), s["currentMatchday"].alias("current_matchday"),
        s["winner"].alias("season_winner"))


def keep_requested_competition(rows: DataFrame) -> DataFrame:
    """Membership rows whose competition is the one the roster was requested for."""
    return rows.where(F.col("competition_id") == F.col("request_key"))


def stamp_load_time(df: DataFrame, at=None) -> DataFrame:
    """Add etl_timestamp_utc: the given instant, or the query's start time (one value for all rows)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("etl_timestamp_utc", stamp)


def competition_ids(competitions: DataFrame) -> DataFrame:
    """Distinct non-null competition ids of the flattened listing."""
    return (competitions.select("competition_id").where(F.col("competition_id").isNotNull()).distinct())


TEAM_DIM_COLUMNS = ["team_id", "team_name", "team_short_name", "team_tla", "team_crest", "team_address",
                    "team_website", "team_founded", "team_club_colors", "team_venue"]
COMPETITION_DIM_COLUMNS = ["competition_id", "competition_name", "competition_code", "competition_type",
                           "area_id", "area_name", "area_code", "area_flag"]


def dim_teams(raw_teams: DataFrame) -> DataFrame:
    """Distinct team attributes; two spellings of one id both survive."""
    return raw_teams.select(*TEAM_DIM_COLUMNS).distinct()


def dim_competitions(raw_competitions: DataFrame) -> DataFrame:
    """Distinct competition and area attributes."""
    return raw_competitions.select(*COMPETITION_DIM_COLUMNS).distinct()


def team_key_conflicts(dim: DataFrame) -> DataFrame:
    """Team ids with more than one dimension row, and their distinct names."""
    return (dim.groupBy("team_id")
               .agg(F.count(F.lit(1)).alias("variants"),
                    F.array_sort(F.collect_set("team_name")).alias("names"))
               .where(F.col("variants") > 1))


def participation_base(membership: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Membership joined to the competition and team lookups (inner joins), 11 columns.

    The lookups are dimension-sized; adaptive execution measures them at run
    time and broadcasts them only when they are actually small.
    """
    comp = competitions.select("competition_id", "competition_name", "season_start_date", "season_end_date")
    team = teams.select("team_id", "team_name")
    m = membership.select("competition_id", "season_id", F.col("current_matchday").alias("matchday"),
                          "team_id", "coach_name", "coach_nationality", "venue")
    joined = m.join(comp, on="competition_id", how="inner").join(team, on="team_id", how="inner")
    return joined.select("competition_id", "competition_name", "season_id", "matchday", "team_id", "team_name",
                         "coach_name", "coach_nationality", "venue", "season_start_date", "season_end_date")


def team_metrics(base: DataFrame) -> DataFrame:
    """Per competition, season and team: matchdays, participations, venues, last season end."""
    return base.groupBy("competition_id", "season_id", "team_id").agg(
        F.countDistinct("matchday").cast("bigint").alias("total_matchdays"),
        F.count(F.lit(1)).cast("bigint").alias("total_participations"),
        F.countDistinct("venue").cast("bigint").alias("unique_venues"),
        F.max("season_end_date").alias("last_season_date"))


def season_metrics(base: DataFrame) -> DataFrame:
    """Per competition and season: distinct teams, greatest season start and end."""
    return base.groupBy("competition_id", "season_id").agg(
        F.countDistinct("team_id").cast("bigint").alias("total_teams"),
        F.max("season_start_date").alias("first_match_date"),
        F.max("season_end_date").alias("last_match_date"))


FACT_COLUMNS = ["competition_id", "competition_name", "season_id", "matchday", "team_id", "team_name",
                "coach_name", "coach_nationality", "venue", "total_matchdays", "total_participations",
                "unique_venues", "total_teams", "first_match_date", "last_match_date"]


def participation_fact(base: DataFrame) -> DataFrame:
    """Every base row with its team and season metrics attached by plain equality.

    Null keys therefore get null metrics, as in a SQL left join.
    """
    tm = team_metrics(base).drop("last_season_date")
    sm = season_metrics(base)
    fact = base.join(tm, on=["competition_id", "season_id", "team_id"], how="left") \
               .join(sm, on=["competition_id", "season_id"], how="left")
    return fact.select(*[F.col(c).cast("int").alias(c) if c.startswith(("total_", "unique_")) else F.col(c)
                         for c in FACT_COLUMNS])


def fact_rules() -> list[tuple[str, Column]]:
    """Quality rules of the fact, in report order; each states the violation."""
    return [
        ("null_key", F.col("competition_id").isNull() | F.col("season_id").isNull()
         | F.col("matchday").isNull() | F.col("team_id").isNull()),
        ("null_team_name", F.col("team_name").isNull()),
        ("negative_metric", (F.col("total_matchdays") < 0) | (F.col("total_participations") < 0)
         | (F.col("unique_venues") < 0) | (F.col("total_teams") < 0)),
        ("reversed_dates", F.col("first_match_date") > F.col("last_match_date")),
    ]


def fact_violations(fact: DataFrame) -> DataFrame:
    """Fact rows breaking a rule, with the array of broken rule names."""
    marked = with_rule_violations(fact, fact_rules())
    return marked.where(F.size("violations") > 0)


def participation_history(answers: DataFrame) -> DataFrame:
    """Membership at every fetched matchday, from all usable roster answers.

    Of several answers for one competition key and matchday only the newest
    counts. One row per (competition, season, team, matchday); venue and
    coach come from the team's first listing in the chosen answer.
    """
    rows = membership_rows(answers).select(
        "request_key", "fetched_at", "pos", F.col("competition.id").alias("competition_id"),
        F.col("season.id").alias("season_id"), F.col("season.currentMatchday").alias("matchday"),
        F.col("t.id").alias("team_id"), F.col("t.venue").alias("venue"), F.col("t.coach.name").alias("coach_name"))
    # the newest answer per competition key and matchday (null matchday is a value too)
    newest = (answers.select("request_key", "fetched_at",
                             parsed(F.col("body"), ROSTERS)["season"]["currentMatchday"].alias("md"))
                     .groupBy("request_key", "md").agg(F.max("fetched_at").alias("chosen_at")))
    chosen = rows.join(newest, on=[rows["request_key"] == newest["request_key"],
                                   rows["matchday"].eqNullSafe(newest["md"]),
                                   rows["fetched_at"] == newest["chosen_at"]], how="left_semi")
    pick = F.min_by(F.struct("venue", "coach_name", "fetched_at"),
                    F.struct((-F.unix_micros("fetched_at")).alias("newest"), F.col("pos")))
    return (chosen.groupBy("competition_id", "season_id", "team_id", "matchday").agg(pick.alias("p"))
                  .select("competition_id", "season_id", "team_id", "matchday", F.col("p.venue").alias("venue"),
                          F.col("p.coach_name").alias("coach_name"), F.col("p.fetched_at").alias("fetched_at")))


def sequence_gaps(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` exceeds the previous value of their key by more than 1."""
    w = Window.partitionBy(*keys).orderBy(col)
    prev = F.lag(col).over(w)
    return (df.where(F.col(col).isNotNull()).select(*keys, col, prev.alias(f"previous_{col}"))
              .where(F.col(col) - F.col(f"previous_{col}") > 1))


def orphan_memberships(membership: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Membership rows whose team or competition is unknown to the lookups."""
    known_t = teams.select("team_id").where(F.col("team_id").isNotNull()).distinct() \
                   .withColumn("_team_known", F.lit(True))
    known_c = competitions.select("competition_id").where(F.col("competition_id").isNotNull()).distinct() \
                          .withColumn("_comp_known", F.lit(True))
    m = membership.select("competition_id", "season_id", "team_id",
                          F.col("current_matchday").alias("matchday"))
    flagged = m.join(known_t, on="team_id", how="left").join(known_c, on="competition_id", how="left")
    t_missing = F.col("_team_known").isNull()
    c_missing = F.col("_comp_known").isNull()
    return (flagged.where(t_missing | c_missing)
                   .select("competition_id", "season_id", "team_id", "matchday",
                           F.when(t_missing & c_missing, "both").when(t_missing, "team")
                            .otherwise("competition").alias("missing")))
