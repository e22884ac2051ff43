"""Load saved answer files into the three raw tables and check that each answer arrived whole.

New files are landed with their text unmodified. The newest usable answer of each
endpoint and request key is then loaded, and every element that it lists is looked up
in the table it should have reached.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import football as fb
from tessera.operators import quality
from tessera.plans import file_loads
from tessera.plans.football.specs import ANSWER_FILES, RAW_COMPETITIONS, RAW_COMPETITIONS_TEAMS, RAW_TEAMS
from tessera.session import materialize, use_utc
from tessera.sources import api, tables

# Per endpoint: its raw table and how answers become its rows.
LOADS = {api.COMPETITIONS: (RAW_COMPETITIONS, fb.flatten_competitions), api.TEAMS: (RAW_TEAMS, fb.flatten_teams),
         api.ROSTERS: (RAW_COMPETITIONS_TEAMS, fb.assemble_membership)}


def table_location(folder: str, spec: tables.TableSpec) -> str:
    return f"{folder.rstrip('/')}/{spec.name.replace('.', '/')}"


def _origin(file_name: Column) -> dict[str, Column]:
    origin = api.answer_origin(file_name)
    return origin | {"fetched_on": F.to_date(origin["fetched_at"])}


def land_files(spark: SparkSession, root: str, folder: str) -> int:
    """Store the new and changed ``.json`` files below ``root``, each as a row with its whole text; returns their number."""
    tree = file_loads.full_path(spark, root)

    def read(paths: list[str]) -> DataFrame:
        files = spark.read.text(paths, wholetext=True)
        return files.select(file_loads.source_file(tree).alias("file_name"), F.col("value").alias("body")).withColumns(_origin(F.col("file_name")))

    partitions = {name: column for name, column in _origin(F.col("file_name")).items() if name in ANSWER_FILES.partition_by}
    return file_loads.load_new_files(spark, root, "*.json", ANSWER_FILES, table_location(folder, ANSWER_FILES), read, partitions)


def expected_rows(answers: DataFrame, endpoint: str) -> DataFrame:
    """``request_key`` and what identifies each row that the answers must give, named as in the endpoint's raw table."""
    if endpoint == api.ROSTERS:
        return fb.membership_rows(answers).select("request_key", F.col("t.id").alias("team_id"), F.col("t.name").alias("team_name"),
                                                  F.col("rc.id").alias("competition_id"))
    one = {api.COMPETITIONS: "competition", api.TEAMS: "team"}[endpoint]
    return api.entity_rows(answers, endpoint, endpoint).select("request_key", F.col("e.id").alias(f"{one}_id"), F.col("e.name").alias(f"{one}_name"))


def load_raw_table(answers: DataFrame, endpoint: str, folder: str, at: dt.datetime) -> DataFrame:
    """Replace an endpoint's raw table by the rows of ``answers``; a table with other columns or too few rows is not published."""
    spark, (spec, flatten) = answers.sparkSession, LOADS[endpoint]

    def check(staged: DataFrame) -> None:
        stored = [spark.read.parquet(file) for file in staged.inputFiles()[:1]]  # partition columns stand in folder names
        for file in stored:
            wrong = quality.check_columns(spark, file, [c for c in spec.columns if c not in spec.partition_by]).where("not matches")
            quality.fail_if_any(wrong, f"{spec.name}: column names or order differ")
        quality.fail_if_any(quality.check_row_count(staged, expected_rows(answers, endpoint)), f"{spec.name}: number of rows differs")

    rows = flatten(answers).withColumn("etl_timestamp_utc", F.lit(at).cast("timestamp"))
    return tables.stage_check_publish(spark, rows, spec, table_location(folder, spec), check)


def compare_load(answers: DataFrame, endpoint: str, table: DataFrame) -> DataFrame:
    """Per request key: elements listed, rows found in the raw table, and the ids listed but not found."""
    expected = expected_rows(answers, endpoint)
    known = [c for c in expected.columns if c != "request_key"]
    held = table.select(*known).distinct()
    found = (expected.join(held, [expected[c].eqNullSafe(held[c]) for c in known], "left_semi")
             .groupBy(F.col("request_key").alias("key")).agg(F.count(F.lit(1)).alias("loaded"), F.collect_set(known[0]).alias("ids")))
    elements = api.parsed(F.col("body"), endpoint)["competitions" if endpoint == api.COMPETITIONS else "teams"]
    listed = answers.select("request_key", F.size(elements).alias("listed"), F.array_compact(elements["id"]).alias("listed_ids"))
    return listed.join(found, F.col("request_key").eqNullSafe(F.col("key")), "left").select(
        F.lit(endpoint).alias("endpoint"), "request_key", F.col("listed").cast("bigint"), F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.array_sort(F.array_except("listed_ids", F.coalesce("ids", F.array().cast("array<bigint>")))).alias("missing_ids"))


def load_response_files(spark: SparkSession, root: str, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Land the files below ``root``, load the raw tables below ``folder``, and report each endpoint and request key.

    ``files`` counts the saved answers and ``unusable`` those that can't be loaded;
    ``loaded_from`` is null if none can. Another run with the same files changes only the load time.
    """
    use_utc(spark)
    at = at or dt.datetime.now(dt.timezone.utc)
    land_files(spark, root, folder)
    landed = api.with_usable(tables.read_table(spark, ANSWER_FILES, table_location(folder, ANSWER_FILES)))
    newest = F.max_by(F.struct("fetched_at", "body"), F.when(F.col("usable"), F.col("fetched_at")))
    groups = materialize(landed.groupBy("endpoint", "request_key").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("usable")).alias("unusable"), newest.alias("newest")))
    loads = []
    for endpoint in LOADS:
        answers = groups.where((F.col("endpoint") == endpoint) & F.col("newest").isNotNull()).select("request_key", "newest.*")
        loads.append(compare_load(answers, endpoint, load_raw_table(answers, endpoint, folder, at)))
    loads = loads[0].union(loads[1]).union(loads[2]).alias("l")
    same = (F.col("g.endpoint") == F.col("l.endpoint")) & F.col("g.request_key").eqNullSafe(F.col("l.request_key"))
    return groups.alias("g").join(loads, same, "left").select(
        "g.endpoint", "g.request_key", "files", "unusable", F.col("newest.fetched_at").alias("loaded_from"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listed", "loaded")],
        F.coalesce("missing_ids", F.array().cast("array<bigint>")).alias("missing_ids"))
