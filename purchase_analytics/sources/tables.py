"""Readers for the input tables and the daily purchase history.

Every reader applies the declared schema and keeps the plan lazy, so filters and
column selections reach the Parquet scan. Feeds may name some columns differently, even
from file to file; a file that lacks a required column under all of its names raises.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.functions.scalars import end_of_day_ts
from purchase_analytics.sources.schemas import (FEED_TIME, KNOWN_NAMES, OPTIONAL_COLUMNS, REQUIRED_COLUMNS,
                                                SNAPSHOT_SCHEMA, TABLE_SCHEMAS, nullable)


def table_path(root: str, name: str) -> str:
    """Location of a named table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named table from ``root`` with its declared schema."""
    return read_path(spark, table_path(root, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table (a file or a folder, partitioned or not) with its declared schema."""
    if name in FEED_TIME:
        return _read_feed(spark, path, name)
    return spark.read.schema(nullable(TABLE_SCHEMAS[name])).parquet(path)


def _read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed whose files may name their columns differently.

    Spark gives all files of a folder the columns of one of them, and what another file calls
    differently would silently read as NULL. So files are grouped by the columns they have,
    and each group is read by its own.
    """
    declared = TABLE_SCHEMAS[name]
    groups = files_by_columns(spark, spark.read.parquet(path).inputFiles())
    usual = set(declared.names)
    if all(usual <= columns and not _known_names(name) & columns - usual for columns in groups):
        return spark.read.schema(nullable(declared)).parquet(path)
    # The folder names between here and a file hold columns as well.
    base = {"basePath": path} if is_folder(spark, path) else {}
    parts = [conform_feed(spark.read.options(**base).parquet(*files), name) for files in groups.values()]
    return reduce(DataFrame.unionByName, parts)


def files_by_columns(spark: SparkSession, files: Iterable[str]) -> dict[frozenset[str], list[str]]:
    """Parquet files grouped by their columns, which only the files' footers are read for."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str) -> frozenset[str]:
        stored = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(stored)
        try:
            return frozenset(f.getName() for f in reader.getFileMetaData().getSchema().getFields())
        finally:
            reader.close()

    files = sorted(unquote(file) for file in files)
    groups: dict[frozenset[str], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, found in zip(files, pool.map(columns, files)):
            groups.setdefault(found, []).append(file)
    return groups


def _known_names(name: str) -> set[str]:
    """All names under which a feed's columns are known."""
    return {n for field in TABLE_SCHEMAS[name].names for n in KNOWN_NAMES.get(field, (field,))}


def conform_feed(feed: DataFrame, name: str, complete: bool = True) -> DataFrame:
    """A feed with its declared column names and types, whichever of the known names it uses.

    Of several known names the first one counts, even where it holds NULL. A column missing
    under all of its names raises, or is NULL if it is optional or the feed needn't be
    ``complete``; the purchase and the landing day are always needed.
    """
    columns = []
    for field in TABLE_SCHEMAS[name].fields:
        names = [n for n in KNOWN_NAMES.get(field.name, (field.name,)) if n in feed.columns]
        if names:
            value = F.col(names[0]).try_cast(field.dataType)
        elif field.name == FEED_TIME[name]:
            value = end_of_day_ts(F.col("transaction_date").try_cast("date"))
        elif field.name not in REQUIRED_COLUMNS and (field.name in OPTIONAL_COLUMNS or not complete):
            value = F.lit(None).cast(field.dataType)
        else:
            raise ValueError(f"{name} has no column {field.name}; it has {', '.join(feed.columns)}")
        columns.append(value.alias(field.name))
    return feed.select(columns)


def keep(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a folder and read them from there."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(nullable(rows.schema)).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a single file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def filter_landing_day(df: DataFrame, day: str | dt.date) -> DataFrame:
    """Keep the rows that landed on ``day``, whatever the folder layout of the feed."""
    return df.filter(F.col("transaction_date") == F.lit(as_date(day)))


def empty_history(spark: SparkSession) -> DataFrame:
    """A typed, empty history: the prior state of a first run."""
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def read_history(spark: SparkSession, path: str | None) -> DataFrame:
    """The daily purchase history at ``path``, or an empty one if it does not exist.

    Only a missing table means "no state yet". A table that exists but cannot be
    read raises, because treating it as empty would silently drop all state.
    """
    if path is None or not path_exists(spark, path):
        return empty_history(spark)
    stored = spark.read.schema(nullable(SNAPSHOT_SCHEMA)).parquet(path)
    return stored.select(*[f.name for f in SNAPSHOT_SCHEMA.fields])


def read_snapshot_partition(spark: SparkSession, path: str, day: str | dt.date) -> DataFrame:
    """One date of the history with the fixed schema and the date column filled.

    Reading the table root with a filter lets Spark prune to the single partition
    folder while still filling ``snapshot_date`` from the folder name.
    """
    return read_history(spark, path).filter(F.col("snapshot_date") == F.lit(as_date(day)))
