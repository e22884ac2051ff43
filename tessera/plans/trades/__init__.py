"""Day-trade jobs over raw trades.

Each query takes ``(spark, source_dir)`` and reads ``trades.parquet`` there.
The two whole jobs publish their tables under the session warehouse:
``first_flip_job`` checks and replaces the per-account table and keeps a
quarantine of rows that cannot be counted; ``greedy_job`` writes the ranked
totals as a CSV report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators import quality
from tessera.plans import table_path
from tessera.session import lake_root, use_utc
from tessera.sources import tables

FIRST_FLIP_TABLE = tables.TableSpec(
    name="trades.fct_day_trades_first_flip",
    schema=T.StructType([T.StructField("account_id", T.LongType()),
                         T.StructField("total_day_trades", T.LongType())]),
    comment="Same-day round trips per account, first-flip rule",
    comments={"account_id": "trading account", "total_day_trades": "day trades counted by the first-flip rule"},
)

VIOLATIONS_TABLE = tables.TableSpec(
    name="trades.trade_input_violations",
    schema=T.StructType([
                         T.StructField("reasons", T.ArrayType(T.StringType()))]),
    comment="Trade rows that cannot be counted, with the rules they break",
)

TOP_K = 20
