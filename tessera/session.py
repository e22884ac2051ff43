"""Session settings and shared-storage locations used by every job."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# All jobs compute calendar days and hours in UTC, whatever the cluster default.
UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and hours do not drift."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster the master and shuffle partitions come from the submit
    command; locally callers may pass them.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return use_utc(builder.getOrCreate())


def warehouse_root(spark: SparkSession) -> str:
    """The shared warehouse folder the session names."""
    root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("spark.sql.warehouse.dir is not set")
    return root.rstrip("/")


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under the warehouse holding the tables built from one source folder.

    Tables derived from different source folders never overwrite each other.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/tessera/{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: spark.checkpoint.dir, else a folder in the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, so
    it is not recomputed per branch; a lost executor re-reads the files
    instead of recomputing the whole lineage.
    """
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet files in the shared checkpoint folder and read them from there.

    Like ``materialize``, for wide rows: compressed columns take a fraction of a
    checkpoint's space, and later steps read only the columns they need.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/stored-{run_id()}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_id() -> str:
    """A fresh identifier for folders a single run creates."""
    return uuid.uuid4().hex[:16]
