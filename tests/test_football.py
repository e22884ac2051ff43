"""Football parsing and modelling on answers built by the test (all made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tessera.operators import football as fb
from tessera.operators import quality
from tessera.sources import api, tables

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def answers(spark, rows):
    return spark.createDataFrame([(e, k, T0 + dt.timedelta(hours=h), b) for e, k, h, b in rows], api.RESPONSE_SCHEMA)


def comp(cid, name="Liga", start="2023-08-01", end="2024-05-11"):
    return {"id": cid, "area": {"id": 1, "name": "Área", "code": "AR", "flag": None}, "name": name, "code": "L",
            "type": "LEAGUE", "emblem": None, "plan": "TIER_ONE",
            "currentSeason": {"id": 10 + cid, "startDate": start, "endDate": end, "currentMatchday": 3,
                              "winner": None},
            "numberOfAvailableSeasons": 3, "lastUpdated": "2024-02-26T00:00:00Z"}


def team(tid, name="Club", venue="Arena", running=(2000,), coach=True, updated="2024-01-28T00:00:00+00:00"):
    t = {"id": tid, "name": name, "shortName": name, "tla": "CLB", "crest": None, "address": "1 Road",
         "website": None, "founded": 1900, "clubColors": "Red", "venue": venue, "lastUpdated": updated,
         "runningCompetitions": [{"id": c, "name": "Liga", "code": "L", "type": "LEAGUE", "emblem": None}
                                 for c in running],
         "coach": ({"id": 7, "firstName": "A", "lastName": "B", "name": "A B", "dateOfBirth": "1970-01-01",
                    "nationality": "X", "contract": {"start": "2021-11", "until": "2024-03"}} if coach else None)}
    return t


def roster(cid, teams, matchday=3, winner=None):
    return json.dumps({"count": len(teams), "filters": {}, "competition": {"id": cid, "name": "Liga", "code": "L",
                                                                           "type": "LEAGUE", "emblem": None},
                       "season": {"id": 10 + cid, "startDate": "2023-08-01", "endDate": "2024-05-11",
                                  "currentMatchday": matchday, "winner": winner},
                       "teams": teams})


def test_usable_answers_and_newest(spark):
    rows = [("competitions", 1, 0, json.dumps({"competitions": [comp(2000)]})),
            ("competitions", 1, 1, '{"message": "rate limited", "errorCode": 429}'),
            ("teams", 1, 0, '{"count": 1, "teams": [{"id": 1'),
            ("teams", 1, 1, json.dumps({"teams": [team(1)]})),
            ("competitions_teams", 2000, 0, roster(2000, [])),
            ("competitions_teams", 2001, 0, json.dumps({"competition": None, "teams": []}))]
    summary = {(r["endpoint"], r["request_key"]): (r["fetched_at"], r["responses"])
               for r in api.latest_usable_summary(answers(spark, rows)).collect()}
    assert summary == {("competitions", 1): (T0, 2), ("teams", 1): (T0 + dt.timedelta(hours=1), 2),
                       ("competitions_teams", 2000): (T0, 1)}
    reasons = sorted(r["reason"] for r in api.unusable_answers(answers(spark, rows)).collect())
    assert reasons == ["invalid_json", "missing_entity", "missing_entity"]


def test_membership_edge_cases(spark):
    teams = [team(1), team(1), team(2, running=()), team(3, running=(2001,)), team(4, coach=False),
             team(5, running=(2000, 2001))]
    ans = answers(spark, [("competitions_teams", 2000, 0, roster(2000, teams, winner={"id": 9, "name": "W"}))])
    members = fb.assemble_membership(ans)
    got = sorted(r["team_id"] for r in members.collect())
    assert got == [1, 1, 4, 5]
    coachless = members.where("team_id = 4").first()
    assert coachless["coach_name"] is None and coachless["contract_start"] is None
    row = members.where("team_id = 5").first()
    assert row["season_start_date"] == dt.datetime(2023, 8, 1) and row["contract_until"] == "2024-03"
    assert json.loads(row["season_winner"]) == {"id": 9, "name": "W"}
    assert fb.explode_running_competitions(ans).count() == 1 + 1 + 0 + 1 + 1 + 2
    assert fb.flatten_coaches(ans).where("coach_id is null").count() == 1
    assert fb.explode_roster_teams(answers(spark, [("competitions_teams", 1, 0, roster(1, []))])).count() == 0


def test_fact_metrics_gaps_and_rules(spark):
    comps = answers(spark, [("competitions", 1, 0, json.dumps({"competitions": [
        comp(2000), comp(2001, start="2024-11-09", end="2024-01-21")]}))])
    team_pages = answers(spark, [("teams", 1, 0, json.dumps({"teams": [team(1), team(2, name="Clüb"),
                                                                       team(2, name="Club 2")]}))])
    membership = fb.assemble_membership(answers(spark, [
        ("competitions_teams", 2000, 0, roster(2000, [team(1), team(2), team(3)])),
        ("competitions_teams", 2001, 0, roster(2001, [team(1, running=(2001,))]))]))
    c_rows, t_rows = fb.flatten_competitions(comps), fb.flatten_teams(team_pages)
    base = fb.participation_base(membership, c_rows, t_rows)
    assert base.count() == 1 + 2 + 1  # team 2 has two spellings, team 3 is unknown
    fact = fb.participation_fact(base)
    metrics = {(r["competition_id"], r["team_id"]): (r["total_participations"], r["total_teams"])
               for r in fact.collect()}
    assert metrics[(2000, 2)] == (2, 2) and metrics[(2001, 1)] == (1, 1)
    violations = {r["competition_id"]: r["violations"] for r in fb.fact_violations(fact).collect()}
    assert violations == {2001: ["reversed_dates"]}
    orphans = fb.orphan_memberships(membership, c_rows, t_rows).collect()
    assert [(r["team_id"], r["missing"]) for r in orphans] == [(3, "team")]
    conflicts = fb.team_key_conflicts(fb.dim_teams(t_rows)).collect()
    assert [(r["team_id"], r["variants"], r["names"]) for r in conflicts] == [(2, 2, ["Club 2", "Clüb"])]


def test_history_keeps_newest_answer_per_matchday_and_finds_gaps(spark):
    rows = [("competitions_teams", 2000, 0, roster(2000, [team(1, venue="Old")], matchday=1)),
            ("competitions_teams", 2000, 1, roster(2000, [team(1, venue="New")], matchday=1)),
            ("competitions_teams", 2000, 2, roster(2000, [team(1)], matchday=2)),
            ("competitions_teams", 2000, 3, roster(2000, [team(1)], matchday=4)),
            ("competitions_teams", 2000, 4, roster(2000, [team(1)], matchday=None))]
    hist = fb.participation_history(answers(spark, rows))
    got = {r["matchday"]: r["venue"] for r in hist.collect()}
    assert got == {1: "New", 2: "Arena", 4: "Arena", None: "Arena"}
    gaps = fb.sequence_gaps(hist, ["competition_id", "season_id", "team_id"], "matchday").collect()
    assert [(r["matchday"], r["previous_matchday"]) for r in gaps] == [(4, 2)]


def test_changed_rows_and_upsert(spark, scratch):
    snapshot = spark.createDataFrame([(1, "A", T0), (2, "B", None)], "team_id bigint, team_name string, "
                                                                     "team_last_updated timestamp")
    current = spark.createDataFrame([(1, "A", T0), (2, "B", None), (3, "C", T0), (1, "A2", T0 + dt.timedelta(1))],
                                    "team_id bigint, team_name string, team_last_updated timestamp")
    got = sorted((r["team_id"], r["change"]) for r in tables.changed_rows(snapshot, current, ["team_id"],
                                                                          ["team_last_updated"]).collect())
    assert got == [(1, "updated"), (3, "new")]


def test_probe_rows_and_row_count(spark):
    df = spark.createDataFrame([(2000, 1), (2018, 2), (1, 3)], "competition_id bigint, area_id bigint")
    probes = quality.select_probe_rows(df, [{"competition_id": 2000, "area_id": 1}, {"competition_id": 2018}])
    assert probes.count() == 2
    expected = spark.createDataFrame([(1,), (2,)], "x int")
    assert quality.check_row_count(probes, expected).count() == 0
    assert quality.check_row_count(df, expected).count() == 1
    report = quality.check_columns(spark, df, ["competition_id", "area"]).where(~F.col("matches")).collect()
    assert [(r["position"], r["expected"], r["actual"]) for r in report] == [(2, "area", "area_id")]


def test_membership_conflicts_both_ways(spark):
    rows = [("competitions_teams", 2000, 0, roster(2000, [team(1), team(1), team(2, running=()), team(3, running=(2000, 2001, 2002, 9))])),
            ("competitions_teams", 2001, 0, roster(2001, [team(4, running=(2001, 2000)), team(5, running=(2001, 2000)), team(None)])),
            ("competitions_teams", 2002, 0, roster(2002, []))]
    found = {(r[0], r[1]): (r[2], r[3]) for r in fb.membership_conflicts(answers(spark, rows)).collect()}
    assert found == {(2000, 2): ("roster_only", []), (2001, 3): ("running_only", [2000]), (2002, 3): ("running_only", [2000]),
                     (2000, 4): ("running_only", [2001]), (2000, 5): ("running_only", [2001])}


def test_only_one_whole_object_is_usable(spark):
    """Bodies made up to be cut off, repeated or followed by other text."""
    good = ['{"teams": []}', ' {"teams": [{"id": 1}], "count": 1}\n', '{"teams": [], "competition": 7}']
    bad = {'{"teams": []} xyz': "invalid_json", '{"teams": []} {"teams": []}': "invalid_json", '{"teams": []}, {"teams": []}': "invalid_json",
           '{"teams": [': "invalid_json", "[]": "invalid_json", "": "invalid_json", "7": "invalid_json",
           '{"teams": null}': "missing_entity", '{"message": "no", "errorCode": 403}': "missing_entity"}
    rows = answers(spark, [("teams", n, 0, body) for n, body in enumerate([*good, *bad])])
    assert {r["body"]: r["reason"] for r in api.unusable_answers(rows).collect()} == bad
