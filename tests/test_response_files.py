"""Saved answers loaded from files; all answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from tessera.plans.football import response_files
from tessera.plans.football.specs import ANSWER_FILES
from tessera.sources import tables


def put(root: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", newline="") as file:
        file.write(text)


def team(number: int | None, *running: int) -> dict:
    return {"id": number, "name": f"Club {number}", "runningCompetitions": [{"id": c} for c in running]}


def test_each_file_is_kept_and_missing_ids_are_reported(spark, scratch):
    root, folder = f"{scratch}/in", f"{scratch}/out"
    roster = lambda *teams: json.dumps({"competition": {"id": 2000}, "season": {"id": 1}, "teams": teams}, indent=1)
    files = {
        "competitions/1/100.json": json.dumps({"competitions": [{"id": 2000, "name": "Liga"}, {"id": None}]}) + "\r\n ",
        "teams/1/100.json": json.dumps({"teams": [team(1), team(1), team(2)]}),
        "teams/1/200.json": json.dumps({"teams": [team(1), team(1), team(3)]}),
        "teams/1/300-late.json": '{"teams": []} more',
        "teams/2/100.json": '{"message": "none"}',
        "competitions_teams/2000/100.json": roster(team(1, 2000), team(2, 2001), team(2, 7), team(None, 5), team(4, 2000, 2000)),
    }
    for name, text in files.items():
        put(root, name, text)
    at = lambda seconds: dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)
    load = lambda: {tuple(r)[:2]: tuple(r)[2:] for r in response_files.load_response_files(spark, root, folder).collect()}
    want = {("competitions", 1): (1, 0, at(100), 2, 2, []), ("teams", 1): (3, 1, at(200), 3, 3, []), ("teams", 2): (1, 1, None, 0, 0, []),
            ("competitions_teams", 2000): (1, 0, at(100), 5, 3, [2])}
    assert load() == want
    landed = tables.read_table(spark, ANSWER_FILES, response_files.table_location(folder, ANSWER_FILES))
    assert {r.file_name: r.body for r in landed.collect()} == files
    assert load() == want and landed.count() == len(files)
    put(root, "teams/2/400.json", json.dumps({"teams": [team(9)]}))
    assert load() == want | {("teams", 2): (2, 1, at(400), 1, 1, [])}


def test_ids_that_did_not_arrive(spark):
    answers = spark.createDataFrame([(1, json.dumps({"teams": [team(3), team(1), team(2), team(3)]}))], "request_key long, body string")
    table = spark.createDataFrame([(1, "Club 1"), (2, "Renamed")], "team_id long, team_name string")
    found = response_files.compare_load(answers.selectExpr("request_key", "now() fetched_at", "body"), "teams", table).collect()
    assert [tuple(r) for r in found] == [("teams", 1, 4, 1, [2, 3])]
