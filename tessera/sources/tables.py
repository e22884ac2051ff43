"""Partitioned Parquet tables: create, overwrite, replace partitions, merge, compact.

There is no transactional table format here, only Parquet folders plus the
session catalog, so every write is one of a few safe shapes:

* whole-table overwrite;
* dynamic partition overwrite, which rewrites only the partitions that
  receive rows (a rerun with the same input changes nothing);
* a static ``INSERT OVERWRITE ... PARTITION`` to clear a partition that must
  become empty;
* stage-then-publish: results are written and checked in a staging folder
  before the published table is replaced, so a failed check keeps the old
  table.

Staging folders are created by the run that uses them and removed by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
import hashlib
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import run_id

# Keys of events are hashes as text, which take half the space with this codec.
CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A declared table: name, typed and commented columns, partition columns and the columns its files are sorted by."""

    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    comments: dict[str, str] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, cast to the declared types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])


def balanced(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Group rows by partition value before a partitioned write, so each value gets few files.

    ``rebalance`` lets adaptive execution split a huge partition value over
    several tasks, so one hot hour or key never lands in a single writer. A
    clustered table is split and sorted by range instead, so that each file of a
    partition holds a narrow range of the clustering columns.
    """
    if spec.cluster_by:
        return cluster_slice(df, [*spec.partition_by, *spec.cluster_by])
    return df.hint("rebalance", *spec.partition_by) if spec.partition_by else df


def _sql_ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _registered_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_sql_ident(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


# Published versions of the table at a location stand in folders named for it.
VERSIONS = "_versions/"


def _belongs(registered: str, location: str) -> bool:
    """True when a registered folder is ``location`` or a published version of it."""
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return norm(registered) == norm(location) or norm(registered).startswith(norm(location) + VERSIONS)


def ensure_table(spark: SparkSession, spec: TableSpec, location: str) -> str:
    """Register the table over ``location`` if absent, with column comments and partitions.

    Returns the catalog name. When the declared name already points at
    another location (a private copy of the table), the copy is registered
    under the declared name plus a suffix derived from its location.
    """
    name = spec.name
    registered = _registered_location(spark, name)
    if registered is not None and not _belongs(registered, location):
        name = f"{spec.name}_{hashlib.sha1(location.encode()).hexdigest()[:10]}"
        registered = _registered_location(spark, name)
    if registered is not None:
        return name
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    cols = []
    for f in spec.schema.fields:
        text = spec.comments.get(f.name, "").replace("'", "\\'")
        cols.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT '{text}'" if text else ""))
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in spec.partition_by)})" if spec.partition_by else ""
    comment = spec.comment.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_sql_ident(name)} ({', '.join(cols)}) USING parquet"
              f"{parts} COMMENT '{comment}' LOCATION '{location}'")
    return name


def refresh_partitions(spark: SparkSession, spec: TableSpec, location: str) -> None:
    """Make the catalog table over ``location`` show the partitions that are there now."""
    name = _sql_ident(ensure_table(spark, spec, location))
    if spec.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def read_table(spark: SparkSession, spec: TableSpec, location: str) -> DataFrame:
    """Read a table by path with its declared schema; an absent table reads as empty."""
    try:
        df = spark.read.schema(spec.schema).parquet(location)
    except Exception as err:  # absent folder: the table has never been written
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], spec.schema)
    return df.select(*spec.columns)


def in_partitions(stored: DataFrame, keys: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a stored table in the partitions that ``keys`` names; folders of other values are not read.

    A join alone would read the whole table. Only partition values reach the driver.
    """
    values = keys.agg(*[F.collect_set(c).alias(c) for c in partition_by]).first()
    for c in partition_by:
        stored = stored.where(F.col(c).isin(values[c]))
    return stored.join(keys, list(partition_by), "left_semi")


@contextmanager
def searchable_times(spark: SparkSession) -> Iterator[None]:
    """Write timestamps in the form for which Parquet keeps the least and greatest value.

    A filter on a time then skips files that can't match; Spark's default form has no such bounds.
    """
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def overwrite_table(df: DataFrame, spec: TableSpec, location: str) -> None:
    """Replace the whole table with ``df``."""
    balanced(spec.conform(df), spec).write.mode("overwrite").partitionBy(*spec.partition_by).parquet(location)
    refresh_partitions(df.sparkSession, spec, location)


def first_load(df: DataFrame, spec: TableSpec, location: str) -> None:
    """Write the first rows of an absent table, which are already grouped by partition value."""
    spec.conform(df).write.mode("errorifexists").option("compression", CODEC).partitionBy(*spec.partition_by).parquet(location)
    refresh_partitions(df.sparkSession, spec, location)


def replace_partitions(spark: SparkSession, df: DataFrame, spec: TableSpec, location: str,
                       keys: DataFrame | None = None) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic partition overwrite).

    ``keys`` optionally names partitions being reloaded; a named partition
    with no rows in ``df`` is cleared with a static overwrite. Rows outside
    the named partitions are rejected. A rerun with the same input leaves
    the table unchanged.
    """
    data = spec.conform(df)
    if keys is not None:
        outside = data.join(keys.select(*spec.partition_by).distinct(), on=list(spec.partition_by),
                            how="left_anti")
        if outside.limit(1).count():
            raise ValueError(f"{spec.name}: rows outside the partitions being replaced")
    (balanced(data, spec).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(*spec.partition_by).parquet(location))
    if keys is not None:
        _clear_emptied(spark, data, spec, location, keys)
    refresh_partitions(spark, spec, location)


def keep_rows(spark: SparkSession, rows: DataFrame, spec: TableSpec, location: str, emptied: DataFrame) -> None:
    """Replace partitions of a table by ``rows``, those of their own rows that are to stay.

    The rows are written by the tasks that read them, without a shuffle. Spark puts the
    new files in place once all are written, so the table may be read meanwhile.
    ``emptied`` names the partitions of which no row stays.
    """
    data = spec.conform(rows).sortWithinPartitions(*spec.partition_by, *spec.cluster_by)
    (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(*spec.partition_by).parquet(location))
    _clear(spark, spec, location, emptied)
    refresh_partitions(spark, spec, location)


def _clear_emptied(spark: SparkSession, data: DataFrame, spec: TableSpec, location: str, keys: DataFrame) -> None:
    """Empty the partitions named in ``keys`` that have no rows in ``data``."""
    _clear(spark, spec, location, keys.select(*spec.partition_by).distinct().join(
        data.select(*spec.partition_by).distinct(), on=list(spec.partition_by), how="left_anti"))


def _clear(spark: SparkSession, spec: TableSpec, location: str, empty: DataFrame) -> None:
    """Empty the partitions that ``empty`` names."""
    # Only partition values reach the driver (one per emptied partition), never rows.
    emptied = empty.collect()
    if not emptied:
        return
    name = ensure_table(spark, spec, location)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                        for f in spec.schema.fields if f.name not in spec.partition_by)
    for row in emptied:
        clause = ", ".join(f"`{c}` = {_literal(row[c])}" for c in spec.partition_by)
        spark.sql(f"INSERT OVERWRITE TABLE {_sql_ident(name)} PARTITION ({clause}) SELECT {nothing} FROM range(0)")


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "\\'") + "'"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging). Never call on table or input paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def stage_check_publish(spark: SparkSession, df: DataFrame, spec: TableSpec, location: str,
                        checks: Callable[[DataFrame], None]) -> DataFrame:
    """Write ``df`` to a new folder beside ``location``, run ``checks`` on it, then switch the table to it in one step.

    If the write or a check fails, the published table is left as it was. The
    result is computed once. Folders of earlier versions stay for readers that
    have already listed them.
    """
    version = f"{location.rstrip('/')}{VERSIONS}{run_id()}"
    try:
        balanced(spec.conform(df), spec).write.mode("errorifexists").partitionBy(*spec.partition_by).parquet(version)
        checks(read_table(spark, spec, version))
    except Exception:
        delete_own_folder(spark, version)
        raise
    point_table(spark, replace(spec, name=ensure_table(spark, spec, location)), version)
    return read_table(spark, spec, version)


def publish_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Publish rows as catalog table ``name`` for readers who know nothing but the name.

    They are written to a new folder under ``folder``, to which the table is then
    switched; until then, and if the write fails, the table shows its old rows.
    """
    spark, version = df.sparkSession, f"{folder.rstrip('/')}/{run_id()}"
    df.write.mode("errorifexists").parquet(version)
    point_table(spark, TableSpec(name, df.schema), version)
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a query as a permanent catalog view, which reads its input anew each time."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    spark.sql(f"CREATE OR REPLACE VIEW {_sql_ident(name)} AS {query}")
    return spark.table(name)


def slice_filter(kind: str, date_col: str = "p_ingest_date_utc", hour_col: str = "p_ingest_hour_utc",
                 date=None, hour: int | None = None, start=None, end=None) -> Column:
    """Predicate on partition columns for one of four slice kinds.

    ``hour_slice`` (date and hour), ``date_slice`` (a date), ``date_range``
    (start and end dates, both inclusive) or ``all``. Written on partition
    columns, so the scan prunes folders.
    """
    d, h = F.col(date_col), F.col(hour_col)
    if kind == "hour_slice":
        return (d == F.lit(date).cast("date")) & (h == F.lit(hour))
    if kind == "date_slice":
        return d == F.lit(date).cast("date")
    if kind == "date_range":
        return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if kind == "all":
        return F.lit(True)
    raise ValueError(f"unknown slice kind {kind!r}")


def write_slice(df: DataFrame, spec: TableSpec, location: str, mode: str = "overwrite") -> None:
    """Overwrite the partitions of a slice (dynamic) or append to the table."""
    data = balanced(spec.conform(df), spec)
    if mode == "append":
        data.write.mode("append").partitionBy(*spec.partition_by).parquet(location)
    elif mode == "overwrite":
        (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
             .partitionBy(*spec.partition_by).parquet(location))
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    refresh_partitions(df.sparkSession, spec, location)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a merge's winner)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def upsert(spark: SparkSession, spec: TableSpec, location: str, changes: DataFrame, keys: Sequence[str],
           order: Sequence[Column]) -> None:
    """Merge ``changes`` into the table: per key the row greatest in ``order`` wins.

    Only the partitions that receive changes are read and rewritten (staged
    first, since they are read from the table itself). Applying the same
    changes twice gives the same table.
    """
    incoming = spec.conform(changes)
    parts = list(spec.partition_by)
    if not path_exists(spark, location):
        replace_partitions(spark, newest_per_key(incoming, keys, order), spec, location)
        return
    touched = incoming.select(*parts).distinct()
    current = read_table(spark, spec, location).join(touched, on=parts, how="left_semi")
    merged = newest_per_key(current.unionByName(incoming), keys, order)
    staging = f"{location.rstrip('/')}_upsert_{run_id()}"
    merged.write.mode("errorifexists").parquet(f"{staging}/rows")
    touched.write.mode("errorifexists").parquet(f"{staging}/keys")
    try:
        replace_partitions(spark, spark.read.schema(spec.schema).parquet(f"{staging}/rows"), spec, location,
                           keys=spark.read.parquet(f"{staging}/keys"))
    finally:
        delete_own_folder(spark, staging)


def changed_rows(snapshot: DataFrame, current: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Current rows whose (keys, compare) values are absent from the snapshot, null-safely.

    Adds ``change``: ``new`` when the key is absent from the snapshot, else ``updated``.
    """
    cols = [*keys, *compare]
    snap = snapshot.select(*cols).distinct()
    cond = [current[c].eqNullSafe(snap[c]) for c in cols]
    fresh = current.join(snap, on=cond, how="left_anti")
    snap_keys = snapshot.select(*keys).distinct().withColumn("_known", F.lit(True))
    key_cond = [fresh[c].eqNullSafe(snap_keys[c]) for c in keys]
    return (fresh.join(snap_keys, on=key_cond, how="left")
                 .select(*[fresh[c] for c in fresh.columns],
                         F.when(F.col("_known"), "updated").otherwise("new").alias("change")))


def erase_keys(df: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``erased``; rows with a null key stay."""
    return df.join(erased.select(key).where(F.col(key).isNotNull()).distinct(), on=key, how="left_anti")


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as CSV with a header and no index column.

    A sorted frame keeps its order across the part files (their names sort
    in order). ``single_file`` gathers everything into one task; use it only
    for small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def compact_files(df: DataFrame, spec: TableSpec, location: str, rows_per_file: int) -> None:
    """Write ``df`` into ``location`` as few files as possible, none over ``rows_per_file`` rows.

    ``rebalance`` lets adaptive execution split a huge partition value over
    several tasks instead of one.
    """
    data = spec.conform(df)
    if spec.partition_by:
        data = data.hint("rebalance", *spec.partition_by)
    (data.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
         .partitionBy(*spec.partition_by).parquet(location))


def point_table(spark: SparkSession, spec: TableSpec, location: str) -> None:
    """Make the catalog table ``spec.name`` read from ``location`` (create it if absent).

    Readers going through the catalog see either the old files or the new ones,
    never a mix. The catalog keeps a folder per partition, so a partitioned table
    is registered anew under a passing name, which then takes the old one's place.
    """
    if not spark.catalog.tableExists(spec.name):
        refresh_partitions(spark, spec, location)
    elif not spec.partition_by:
        spark.sql(f"ALTER TABLE {_sql_ident(spec.name)} SET LOCATION '{location}'")
    else:
        fresh, old = (f"{spec.name}_{part}_{run_id()}" for part in ("new", "old"))
        refresh_partitions(spark, replace(spec, name=fresh), location)
        spark.sql(f"ALTER TABLE {_sql_ident(spec.name)} RENAME TO {_sql_ident(old)}")
        spark.sql(f"ALTER TABLE {_sql_ident(fresh)} RENAME TO {_sql_ident(spec.name)}")
        spark.sql(f"DROP TABLE {_sql_ident(old)}")  # an external table: its files stay
    spark.catalog.refreshTable(spec.name)


def compact_table(spark: SparkSession, spec: TableSpec, location: str, new_location: str,
                  rows_per_file: int) -> DataFrame:
    """Rewrite the table at ``location`` into fewer files under ``new_location``, then point the table there.

    Rows and partition values are unchanged; no file holds more than
    ``rows_per_file`` rows. The old files stay in place for readers that
    already listed them.
    """
    compact_files(read_table(spark, spec, location), spec, new_location, rows_per_file)
    point_table(spark, spec, new_location)
    return read_table(spark, spec, new_location)


def cluster_slice(df: DataFrame, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Order a slice's rows by ``by`` so files hold narrow value ranges (a one-column z-order)."""
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return ranged.sortWithinPartitions(*by)
