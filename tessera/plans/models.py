"""Models published for reporting tools, which know them by their catalog names alone.

The day-trade count is a view, so it always shows the trades as they are; the
football tables keep their rows until they are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import football, table_path
from tessera.session import lake_root, use_utc
from tessera.sources import tables

SCHEMA = "reporting"

# First-flip day trades per account: a change of side counts if the trade before it is none.
DAY_TRADES = """
WITH valid AS (
  SELECT account_id, symbol, lower(trim(side)) AS side, qty, `timestamp` AS at, CAST(`timestamp` AS DATE) AS day
  FROM parquet.`{path}`
  WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND `timestamp` IS NOT NULL AND lower(trim(side)) IN ('buy', 'sell')
), flips AS (
  SELECT *, coalesce(lag(side) OVER (PARTITION BY account_id, symbol, day ORDER BY at, side, qty) <> side, false) AS flip
  FROM valid
), marked AS (
  SELECT account_id, flip AND NOT coalesce(
    lag(flip) OVER (PARTITION BY account_id, symbol, day ORDER BY at, side, qty, flip DESC), false) AS counts
  FROM flips
)
SELECT account_id, count_if(counts) AS total_day_trades FROM marked GROUP BY account_id
"""


def publish_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all models and read each back by name: model, kind, column_count, row_count."""
    use_utc(spark)
    tables.publish_view(spark, f"{SCHEMA}.fct_pdt_count", DAY_TRADES.format(path=table_path(source_dir, "trades")))
    jobs = {"raw_competitions": football.raw_competitions_job, "raw_teams": football.raw_teams_job,
            "raw_competitions_teams": football.raw_competitions_teams_job, "dim_teams": football.dim_teams_job,
            "dim_competitions": football.dim_competitions_job}
    for name, job in jobs.items():
        tables.publish_table(job(spark, source_dir), f"{SCHEMA}.{name}", f"{lake_root(spark, source_dir)}/{SCHEMA}/{name}")
    report = []
    for name in ("fct_pdt_count", *jobs):
        stored = spark.table(f"{SCHEMA}.{name}")
        report.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit("table" if name in jobs else "view").alias("kind"),
            F.lit(len(stored.columns)).alias("column_count"), "row_count"))
    out = report[0]
    for rows in report[1:]:
        out = out.unionByName(rows)
    return out
