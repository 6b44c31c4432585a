"""Writing the date-partitioned purchase history.

Partitions are replaced whole: a write replaces exactly the dates it carries
(dynamic partition overwrite) and leaves every other date untouched, so a rerun
of a day gives the same table. Dates a run was asked to rebuild but which came
out empty are removed, so stale rows cannot survive a rerun. Output files are balanced by Spark's rebalance hint instead of forcing one
task per date, which would not scale with the size of a day.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purchase_analytics.sources.schemas import SNAPSHOT_SCHEMA
from purchase_analytics.sources.tables import as_date, path_exists


def partition_dates(spark: SparkSession, table: str, column: str = "snapshot_date") -> list[dt.date]:
    """Dates that have a ``column=`` partition folder under ``table`` (a listing, no data read)."""
    if not path_exists(spark, table):
        return []
    folder = re.compile(rf"^{re.escape(column)}=(\d{{4}}-\d{{2}}-\d{{2}})$")
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(root):
        match = folder.match(status.getPath().getName())
        if status.isDirectory() and match:
            out.append(dt.date.fromisoformat(match.group(1)))
    return sorted(out)


def clear_partition(spark: SparkSession, table: str, day, schema: StructType = SNAPSHOT_SCHEMA,
                    column: str = "snapshot_date") -> None:
    """Replace one date partition with no rows, then remove the empty folder just written."""
    empty = spark.createDataFrame([], schema).drop(column)
    folder = f"{table.rstrip('/')}/{column}={as_date(day).isoformat()}"
    empty.write.mode("overwrite").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_dated(df: DataFrame, table: str, schema: StructType, column: str, rebuild_dates: Iterable = (),
                files_per_date: int | None = None, balance: bool = True) -> list[dt.date]:
    """Write rows into a table partitioned by the date ``column``, replacing only the dates they carry.

    ``rebuild_dates`` are dates the caller recomputed; any of them that got no
    rows but exist in the table are cleared. ``files_per_date`` forces that many
    files per date (1 gives one file per date); by default Spark balances files,
    unless ``balance`` is off because the rows are dealt out by date already.
    Returns the dates written.
    """
    spark = df.sparkSession
    rows = df.select(*schema.names)
    if files_per_date is None:
        rows = rows.hint("rebalance", column) if balance else rows
    else:
        salt = (F.abs(F.xxhash64("purchase_id")) % files_per_date) if files_per_date > 1 else F.lit(0)
        rows = rows.repartition(column, salt) if files_per_date > 1 else \
            rows.repartition(column)
    seen = Observation("written_dates")
    (rows.observe(seen, F.collect_set(column).alias("dates"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(column).parquet(table))
    written = {as_date(d) for d in (seen.get.get("dates") or [])}
    stale = {as_date(d) for d in rebuild_dates} - written
    for day in sorted(stale & set(partition_dates(spark, table, column))):
        clear_partition(spark, table, day, schema, column)
    return sorted(written)


def write_history(df: DataFrame, table: str, rebuild_dates: Iterable = (),
                  files_per_date: int | None = None, balance: bool = True) -> list[dt.date]:
    """Write history rows into ``table``, replacing only the dates they carry (see ``write_dated``)."""
    return write_dated(df, table, SNAPSHOT_SCHEMA, "snapshot_date", rebuild_dates, files_per_date, balance)
