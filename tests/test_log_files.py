"""Log files loaded in several deliveries; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from tessera.plans.telemetry import log_files
from tessera.plans.telemetry.specs import BRONZE
from tessera.sources import tables

BODY = "{ 'Name': 'Issue', 'UserId': 7 }"


def put(root: str, name: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w") as file:
        file.write("".join(line + "\n" for line in lines))


def line(minute: int, body: str = BODY) -> str:
    return "\t".join(["Telemetry", f"2024-03-05T03:{minute:02d}:00+0000", "app", "S1", str(minute), body])


def test_only_new_and_changed_files_are_read(spark, scratch):
    root, table = f"{scratch}/in", f"{scratch}/bronze"
    first, odd, late = (f"logs/2024/03/05/{name}.tsv" for name in ("03/a", "03/b +1%20[x]", "04/c"))
    load = lambda **folders: log_files.load_log_files(spark, root, table, **folders)
    report = lambda: {r.file_name: tuple(r)[3:] for r in log_files.file_report(tables.read_table(spark, BRONZE, table)).collect()}
    assert load() == 0 and report() == {}
    at = lambda minute: dt.datetime(2024, 3, 5, 3, minute)
    put(root, first, line(1), line(1), line(2, "{ 'Name': \"cut"), "\t\t\t\t\t", line(9, ""))
    put(root, late)
    assert load(folders=["logs/2024/03/05/03", "logs/2024/03/05/07"]) == 1
    want = {first: (5, 1, 3, at(1), at(9))}
    assert report() == want
    put(root, odd, line(5))
    # A file that was read again would now show its new text.
    changed = os.stat(f"{root}/{first}")
    put(root, first, line(3))
    with open(f"{root}/{first}", "a") as file:
        file.write(" " * (changed.st_size - file.tell()))
    os.utime(f"{root}/{first}", ns=(changed.st_atime_ns, changed.st_mtime_ns))
    assert load() == 1  # empty files hold nothing to load
    want |= {odd: (1, 0, 0, at(5), at(5))}
    assert report() == want
    assert load() == 0
    put(root, first, line(4))
    put(root, late, line(6))
    assert load() == 2
    assert report() == {**want, first: (1, 0, 0, at(4), at(4)), late: (1, 0, 0, at(6), at(6))}
    stored = tables.read_table(spark, BRONZE, table)
    assert {(r.file_name, r.event_name, r.p_ingest_hour_utc) for r in stored.collect()} == {(first, "Issue", 3), (odd, "Issue", 3), (late, "Issue", 4)}


def test_late_file_leaves_other_hours_unread(spark, scratch):
    root, table = f"{scratch}/in", f"{scratch}/bronze"
    put(root, "logs/2024/03/05/03/a.tsv", line(1))
    assert log_files.load_log_files(spark, root, table) == 1
    other = f"{table}/p_ingest_date_utc=2024-03-05/p_ingest_hour_utc=7"
    os.makedirs(other)
    with open(f"{other}/part-broken.parquet", "w") as file:
        file.write("made up for this test: a file that can't be read")
    put(root, "logs/2024/03/05/03/b.tsv", line(2))
    assert log_files.load_log_files(spark, root, table) == 1
    stored = tables.read_table(spark, BRONZE, table).where("p_ingest_hour_utc = 3")
    assert sorted(r.file_name for r in stored.collect()) == ["logs/2024/03/05/03/a.tsv", "logs/2024/03/05/03/b.tsv"]
