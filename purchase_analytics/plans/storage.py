"""Storage jobs over the history and the GMV fact: partition reads, compaction,
CSV export and import, and publishing the fact as a catalog table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.session import new_work_dir
from purchase_analytics.sources.history_store import write_history
from purchase_analytics.sources.snapshot_csv import read_csv, write_csv
from purchase_analytics.sources.tables import (read_history, read_snapshot_partition, read_table,
                                               table_path)

PARTITION_DAY = dt.date(2023, 3, 30)

FACT_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  purchase_id STRING, product_id STRING, subsidiaria STRING, valor_gmv DOUBLE,
  transaction_date DATE)
USING PARQUET
PARTITIONED BY (transaction_date)
LOCATION '{location}'
"""


def compact_history(history: DataFrame, target: str) -> None:
    """Rewrite the history partitioned by date with exactly one data file per date.

    One file per date means one writer task per date; that is the point of the
    compaction, so it is kept for this job only.
    """
    write_history(history, target, files_per_date=1)


def publish_fact_table(spark: SparkSession, fact: DataFrame, location: str, name: str) -> DataFrame:
    """Write the GMV fact partitioned by date, declare it if absent, register its partitions.

    Without registering the partitions a freshly declared partitioned table
    reads as empty. Returns the catalog table.
    """
    (fact.select("purchase_id", "product_id", "subsidiaria", "valor_gmv", "transaction_date")
     .hint("rebalance", "transaction_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("transaction_date").parquet(location))
    spark.sql(FACT_TABLE_DDL.format(name=name, location=location))
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def fact_rows_by_day(fact: DataFrame) -> DataFrame:
    """Rows and GMV per transaction date."""
    return fact.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows"),
                                                F.sum("valor_gmv").alias("gmv"))


# Jobs over a folder of tables -------------------------------------------------

def run_read_snapshot_partition(spark: SparkSession, tables: str) -> DataFrame:
    """One date of the history with the fixed schema."""
    return read_snapshot_partition(spark, table_path(tables, "consolidated_purchase_daily"),
                                   PARTITION_DAY)


def run_compact_snapshot_files(spark: SparkSession, tables: str) -> DataFrame:
    """The history rewritten with one file per date, read back."""
    target = f"{new_work_dir(spark, 'compact')}/consolidated_purchase_daily"
    compact_history(read_table(spark, tables, "consolidated_purchase_daily"), target)
    return read_history(spark, target)


def run_snapshot_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """The history exported to the semicolon CSV dialect and read back."""
    path = f"{new_work_dir(spark, 'csv')}/consolidated_purchase_daily_csv"
    write_csv(read_table(spark, tables, "consolidated_purchase_daily"), path)
    return read_csv(spark, path)


def run_register_fact_table(spark: SparkSession, tables: str) -> DataFrame:
    """The GMV fact published as a partitioned catalog table, summarised per date through it."""
    location = f"{new_work_dir(spark, 'fact-table')}/fact_historic_gmv"
    name = f"fact_historic_gmv_{uuid.uuid4().hex[:8]}"
    table = publish_fact_table(spark, read_table(spark, tables, "fact_historic_gmv"), location, name)
    return fact_rows_by_day(table)


# Reference SQL (DuckDB dialect, tables as views under their names) -------------

READ_SNAPSHOT_PARTITION_SQL = """
SELECT * FROM consolidated_purchase_daily WHERE snapshot_date = DATE '2023-03-30'
"""

COMPACT_SNAPSHOT_FILES_SQL = "SELECT * FROM consolidated_purchase_daily"

SNAPSHOT_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (date_trunc('second', src_purchase_ts) AS src_purchase_ts,
                  date_trunc('second', src_items_ts) AS src_items_ts,
                  date_trunc('second', src_extra_ts) AS src_extra_ts)
FROM consolidated_purchase_daily
"""

REGISTER_FACT_TABLE_SQL = """
SELECT transaction_date, COUNT(*) AS rows, SUM(valor_gmv) AS gmv
FROM fact_historic_gmv GROUP BY transaction_date
"""
