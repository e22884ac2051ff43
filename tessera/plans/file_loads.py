"""Load folder trees of files into partitioned tables, reading only files that are new or changed.

A ledger beside the table lists every loaded file with its modification time and
size. A run lists the tree, leaves out what the ledger knows, and replaces the rows
of the remaining files in the partitions they belong to. Files are recorded once
their rows are written, so a run that stops halfway loads its last step again and
no row twice.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.telemetry.merges import rewrite_partitions
from tessera.session import store
from tessera.sources import tables

LEDGER = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("modified", T.TimestampType()),
                       T.StructField("n_bytes", T.LongType()), T.StructField("loaded_at", T.TimestampType())])
FILES_PER_STEP = 10_000  # names the driver holds at a time


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark reports the paths of files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def name_below(path: Column, root: str) -> Column:
    """The part of a file's path below the folder ``root``, given as by ``full_path``."""
    return F.substr(F.regexp_replace(path, r"^(\w+):///", "$1:/"), F.lit(len(root.rstrip("/")) + 2))


def source_file(root: str) -> Column:
    """Name below ``root`` of the file that a row was read from."""
    escaped = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return name_below(F.url_decode(escaped), root)


def list_files(spark: SparkSession, root: str, names: str, folders: Sequence[str] = ("",)) -> DataFrame:
    """Files below ``folders`` of ``root`` whose names match a glob: file_name, modified, n_bytes. Contents are not read.

    A folder that doesn't exist holds no files, and empty files are left out: Spark doesn't list them.
    """
    root = full_path(spark, root)
    present = [path for path in (f"{root}/{folder}".rstrip("/") for folder in folders) if tables.path_exists(spark, path)]
    if not present:
        return spark.createDataFrame([], LEDGER).drop("loaded_at")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", names).load(present)
    return listed.select(name_below(F.col("path"), root).alias("file_name"), F.col("modificationTime").alias("modified"),
                         F.col("length").alias("n_bytes"))


def ledger_path(location: str) -> str:
    return f"{location.rstrip('/')}_ledger"


def loaded_files(spark: SparkSession, location: str) -> DataFrame:
    """The files in the table at ``location``, each as last loaded: file_name, modified, n_bytes."""
    path = ledger_path(location)
    rows = spark.read.schema(LEDGER).parquet(path) if tables.path_exists(spark, path) else spark.createDataFrame([], LEDGER)
    return rows.groupBy("file_name").agg(F.max_by(F.struct("modified", "n_bytes"), "loaded_at").alias("last")).select("file_name", "last.*")


def _steps(files: DataFrame, size: int) -> Iterator[list]:
    """The files in order of their names, so that a partition's files mostly share a step."""
    rows = files.orderBy("file_name").toLocalIterator()
    while step := list(itertools.islice(rows, size)):
        yield step


def load_new_files(spark: SparkSession, root: str, names: str, spec: tables.TableSpec, location: str,
                   read: Callable[[list[str]], DataFrame], partition_of: Mapping[str, Column],
                   folders: Sequence[str] = ("",), files_per_step: int = FILES_PER_STEP) -> int:
    """Bring the table at ``location`` up to date with the files below ``root``; returns how many were read.

    ``read`` gives the table's rows of some paths, with their ``file_name``;
    ``partition_of`` gives each partition column from a file's name. Rows without a
    file name, such as markers of empty hours, give way to the first file of their partition.
    """
    tree, loaded = full_path(spark, root), 0
    # sorting reads its input twice, so the tree is listed before
    fresh = store(list_files(spark, root, names, folders).join(loaded_files(spark, location), ["file_name", "modified", "n_bytes"], "left_anti"))
    for step in _steps(fresh, files_per_step):
        files = spark.createDataFrame(step, fresh.schema)
        touched = files.select(*[column.alias(name) for name, column in partition_of.items()]).distinct()
        paths = [f"{tree}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", row.file_name) for row in step]
        stored = tables.read_table(spark, spec, location).where("file_name is not null")
        kept = tables.in_partitions(stored, touched, spec.partition_by).join(files, "file_name", "left_anti")
        rewrite_partitions(spark, spec, location, kept.select(*spec.columns).unionByName(spec.conform(read(paths))), touched)
        files.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(ledger_path(location))
        loaded += len(step)
    return loaded
