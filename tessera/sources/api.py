"""Stored football API answers: landing, usability, newest answer per key, typed parsing.

Answers are kept as ``(endpoint, request_key, fetched_at, body)`` rows and
parsed on the executors with ``from_json`` against narrow declared schemas
(squads and staff are never parsed). Choosing the newest usable answer is
an aggregate (``max_by``), so it combines map-side and a key fetched many
times never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPETITIONS, TEAMS, ROSTERS = "competitions", "teams", "competitions_teams"

RESPONSE_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_key", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
RESPONSE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields]

_S = T.StringType()
AREA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", _S),
                     T.StructField("code", _S), T.StructField("flag", _S)])
COMP = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", _S), T.StructField("code", _S),
                     T.StructField("type", _S), T.StructField("emblem", _S)])
CLUB_FIELDS = [T.StructField("id", T.LongType()), T.StructField("name", _S), T.StructField("shortName", _S),
               T.StructField("tla", _S), T.StructField("crest", _S), T.StructField("address", _S),
               T.StructField("website", _S), T.StructField("founded", T.IntegerType()),
               T.StructField("clubColors", _S), T.StructField("venue", _S)]
TEAM = T.StructType([*CLUB_FIELDS, T.StructField("lastUpdated", _S)])
COMPETITION = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("area", AREA), T.StructField("name", _S),
    T.StructField("code", _S), T.StructField("type", _S), T.StructField("emblem", _S), T.StructField("plan", _S),
    T.StructField("currentSeason", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("startDate", _S), T.StructField("endDate", _S),
        T.StructField("currentMatchday", T.IntegerType()), T.StructField("winner", TEAM)])),
    T.StructField("numberOfAvailableSeasons", T.IntegerType()), T.StructField("lastUpdated", _S),
])
COACH = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("firstName", _S), T.StructField("lastName", _S),
    T.StructField("name", _S), T.StructField("dateOfBirth", _S), T.StructField("nationality", _S),
    T.StructField("contract", T.StructType([T.StructField("start", _S), T.StructField("until", _S)])),
])
ROSTER_TEAM = T.StructType([*CLUB_FIELDS, T.StructField("runningCompetitions", T.ArrayType(COMP)),
                            T.StructField("coach", COACH), T.StructField("lastUpdated", _S)])
# The roster's season winner is kept as the JSON text of the object.
ROSTER = T.StructType([
    T.StructField("competition", COMP),
    T.StructField("season", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("startDate", _S), T.StructField("endDate", _S),
        T.StructField("currentMatchday", T.IntegerType()), T.StructField("winner", _S)])),
    T.StructField("teams", T.ArrayType(ROSTER_TEAM)),
])
ENVELOPES = {
    COMPETITIONS: T.StructType([T.StructField("competitions", T.ArrayType(COMPETITION))]),
    TEAMS: T.StructType([T.StructField("teams", T.ArrayType(TEAM))]),
    ROSTERS: ROSTER,
}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Stored answers from Parquet with the declared four-column schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path).select(*RESPONSE_COLUMNS)


# Where an answer's file says what it holds: <endpoint>/<request_key>/<epoch seconds>, with any suffix after a hyphen.
ANSWER_FILE = r"([^/]+)/([^/]+)/([0-9]+)(?:-[^/]*)?\.json$"


def answer_origin(file_name: Column) -> dict[str, Column]:
    """Endpoint, request key and fetch time of a saved answer, from its file's name."""
    part = lambda n: F.regexp_extract(file_name, ANSWER_FILE, n)
    return {"endpoint": part(1), "request_key": part(2).try_cast("bigint"),
            "fetched_at": F.timestamp_seconds(part(3).try_cast("bigint"))}


def parsed(body: Column, endpoint: str) -> Column:
    """The body parsed against the endpoint's envelope; null fields where absent."""
    return F.from_json(body, ENVELOPES[endpoint])


def _single(body: Column, shape: T.DataType) -> Column:
    """The body as one JSON object of ``shape``; null when it is cut off, anything else, or followed by more text.

    The parser stops after the first value of a text. Inside brackets it must
    read to the end, and a second object shows as a second element.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(shape))
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def is_json_object(body: Column) -> Column:
    """True when the whole body parses as one JSON object (cut-off bodies do not)."""
    return _single(body, T.MapType(T.StringType(), T.StringType())).isNotNull()


# Top-level shape of any answer: enough to tell which entity it holds, parsed once.
_SHAPE = T.StructType([
    T.StructField("competitions", T.ArrayType(T.StringType())),
    T.StructField("teams", T.ArrayType(T.StringType())),
    T.StructField("competition", T.MapType(T.StringType(), T.StringType())),
])


def is_usable(endpoint: Column, body: Column) -> Column:
    """An answer is usable when it is a JSON object holding its endpoint's entity.

    competitions: a competitions array; teams: a teams array;
    competitions_teams: a competition object and a teams array (may be empty).
    Error objects, cut-off bodies and objects followed by other text are not
    usable. One parse of the top level decides.
    """
    shape = _single(body, _SHAPE)
    return F.coalesce(shape.isNotNull() & (
        ((endpoint == COMPETITIONS) & shape["competitions"].isNotNull())
        | ((endpoint == TEAMS) & shape["teams"].isNotNull())
        | ((endpoint == ROSTERS) & shape["competition"].isNotNull() & shape["teams"].isNotNull())), F.lit(False))


def with_usable(responses: DataFrame) -> DataFrame:
    return responses.withColumn("usable", is_usable(F.col("endpoint"), F.col("body")))


def latest_usable_summary(responses: DataFrame) -> DataFrame:
    """Per endpoint and key: the newest usable answer and how many answers there were."""
    flagged = with_usable(responses)
    newest = F.max_by(F.struct("fetched_at", "body"), F.when(F.col("usable"), F.col("fetched_at")))
    return (flagged.groupBy("endpoint", "request_key")
                   .agg(newest.alias("n"), F.count(F.lit(1)).alias("responses"))
                   .where(F.col("n").isNotNull())
                   .select("endpoint", "request_key", F.col("n.fetched_at").alias("fetched_at"),
                           F.col("n.body").alias("body"), F.col("responses").cast("bigint")))


def latest_usable(responses: DataFrame, endpoint: str, fetched_before: Column | None = None) -> DataFrame:
    """Newest usable answer per request key of one endpoint, optionally at or before a cutoff."""
    rows = responses.where(F.col("endpoint") == endpoint)
    if fetched_before is not None:
        rows = rows.where(F.col("fetched_at") <= fetched_before)
    flagged = with_usable(rows)
    newest = F.max_by(F.struct("fetched_at", "body"), F.when(F.col("usable"), F.col("fetched_at")))
    return (flagged.groupBy("endpoint", "request_key").agg(newest.alias("n"))
                   .where(F.col("n").isNotNull())
                   .select("endpoint", "request_key", F.col("n.fetched_at").alias("fetched_at"),
                           F.col("n.body").alias("body")))


def usable_answers(responses: DataFrame, endpoint: str) -> DataFrame:
    """Every usable answer of one endpoint, not only the newest."""
    rows = with_usable(responses.where(F.col("endpoint") == endpoint))
    return rows.where("usable").drop("usable")


def unusable_answers(responses: DataFrame) -> DataFrame:
    """Answers that cannot be used, with why: not a JSON object, or no entity field."""
    flagged = with_usable(responses)
    return (flagged.where(~F.col("usable"))
                   .select(*RESPONSE_COLUMNS,
                           F.when(~is_json_object(F.col("body")), "invalid_json")
                            .otherwise("missing_entity").alias("reason")))


def entity_rows(answers: DataFrame, endpoint: str, field: str) -> DataFrame:
    """One row per element of the entity array, with the answer's key and fetch time."""
    doc = parsed(F.col("body"), endpoint)
    return (answers.select("request_key", "fetched_at", F.explode(doc[field]).alias("e")))
