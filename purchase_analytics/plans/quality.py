"""Data-quality checks of the daily purchase history and the GMV fact.

GMV outliers use Tukey fences from the exact quartiles of all non-NULL GMV values
of the table, computed in a distributed way (see ``exact_quantiles``). The fences
are one row, attached to every row through a broadcast join on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.operators.quantiles import exact_quantiles
from purchase_analytics.sources.tables import read_table


def duplicate_snapshot_keys(history: DataFrame) -> DataFrame:
    """Purchase and date pairs stored more than once, with the number of copies."""
    return (history.groupBy("purchase_id", "snapshot_date").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def gmv_fences(history: DataFrame) -> DataFrame:
    """One row: lower and upper Tukey fences of all non-NULL GMV values."""
    q = exact_quantiles(history, "gmv", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select((F.col("q1") - 1.5 * iqr).alias("low_fence"),
                    (F.col("q3") + 1.5 * iqr).alias("high_fence"))


def with_fences(history: DataFrame) -> DataFrame:
    """Every history row with the fences attached (a one-row broadcast)."""
    fences = F.broadcast(gmv_fences(history).withColumn("_one", F.lit(1)))
    return history.withColumn("_one", F.lit(1)).join(fences, "_one").drop("_one")


def _outlier_side() -> F.Column:
    gmv = F.col("gmv").cast("double")
    return (F.when(gmv < F.col("low_fence"), F.lit("low"))
            .when(gmv > F.col("high_fence"), F.lit("high")))


def gmv_outlier_rows(history: DataFrame) -> DataFrame:
    """History rows beyond the fences; copies of one purchase and date yield one row."""
    flagged = with_fences(history).withColumn("side", _outlier_side())
    return (flagged.filter(F.col("side").isNotNull())
            .dropDuplicates(["purchase_id", "snapshot_date"])
            .select("purchase_id", "snapshot_date", "gmv", "side"))


def snapshot_quality_report(history: DataFrame) -> DataFrame:
    """Per date: rows, repeated keys, NULL critical fields and GMV outliers.

    One aggregation per (date, purchase) followed by one per date, so a date's
    repeated keys are counted without a second pass over the table.
    """
    flagged = with_fences(history).withColumn("_outlier", _outlier_side().isNotNull())
    per_key = flagged.groupBy("snapshot_date", "purchase_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("buyer_id").isNull()).alias("_nb"),
        F.count_if(F.col("producer_id").isNull()).alias("_np"),
        F.count_if(F.col("gmv").isNull()).alias("_ng"),
        F.count_if(F.col("subsidiary").isNull()).alias("_ns"),
        F.count_if(F.col("is_paid").isNull()).alias("_ni"),
        F.count_if(F.col("_outlier")).alias("_no"))
    return per_key.groupBy("snapshot_date").agg(
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_keys"),
        F.sum("_nb").alias("null_buyer"), F.sum("_np").alias("null_producer"),
        F.sum("_ng").alias("null_gmv"), F.sum("_ns").alias("null_subsidiary"),
        F.sum("_ni").alias("null_is_paid"), F.sum("_no").alias("gmv_outliers"))


def approx_gmv_quantiles_by_subsidiary(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of GMV fact amounts per subsidiary.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a subsidiary holding most rows is still aggregated in
    parallel; its rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("valor_gmv", [0.5, 0.9], accuracy)
    return (fact.filter(F.col("valor_gmv").isNotNull()).groupBy("subsidiaria")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("subsidiaria", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# Jobs over a folder of tables -------------------------------------------------

def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "consolidated_purchase_daily")


def run_duplicate_snapshot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase and date pairs stored more than once."""
    return duplicate_snapshot_keys(_history(spark, tables))


def run_gmv_outlier_rows(spark: SparkSession, tables: str) -> DataFrame:
    """History rows beyond the GMV quartile fences."""
    return gmv_outlier_rows(_history(spark, tables))


def run_snapshot_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts per history date."""
    return snapshot_quality_report(_history(spark, tables))


def run_approx_gmv_quantiles_by_subsidiary(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate GMV fact median and 90th percentile per subsidiary."""
    return approx_gmv_quantiles_by_subsidiary(read_table(spark, tables, "fact_historic_gmv"))


# Reference SQL (DuckDB dialect, tables as views under their names) -------------

FENCES_SQL = """
  SELECT q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence
  FROM (SELECT quantile_cont(CAST(gmv AS DOUBLE), [0.25, 0.75]) AS q
        FROM consolidated_purchase_daily WHERE gmv IS NOT NULL)
"""

DUPLICATE_SNAPSHOT_KEYS_SQL = """
SELECT purchase_id, snapshot_date, COUNT(*) AS copies FROM consolidated_purchase_daily
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

GMV_OUTLIER_ROWS_SQL = f"""
SELECT DISTINCT purchase_id, snapshot_date, gmv,
       CASE WHEN CAST(gmv AS DOUBLE) < low_fence THEN 'low' ELSE 'high' END AS side
FROM consolidated_purchase_daily, ({FENCES_SQL}) f
WHERE CAST(gmv AS DOUBLE) < low_fence OR CAST(gmv AS DOUBLE) > high_fence
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH h AS (SELECT * FROM consolidated_purchase_daily, ({FENCES_SQL}) f),
dup AS (SELECT snapshot_date, COUNT(*) AS duplicate_keys FROM (
          SELECT snapshot_date, purchase_id FROM h GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1)
SELECT h.snapshot_date, COUNT(*) AS rows, COALESCE(MAX(dup.duplicate_keys), 0) AS duplicate_keys,
       COUNT(*) FILTER (WHERE buyer_id IS NULL) AS null_buyer,
       COUNT(*) FILTER (WHERE producer_id IS NULL) AS null_producer,
       COUNT(*) FILTER (WHERE gmv IS NULL) AS null_gmv,
       COUNT(*) FILTER (WHERE subsidiary IS NULL) AS null_subsidiary,
       COUNT(*) FILTER (WHERE is_paid IS NULL) AS null_is_paid,
       COUNT(*) FILTER (WHERE CAST(gmv AS DOUBLE) < low_fence
                           OR CAST(gmv AS DOUBLE) > high_fence) AS gmv_outliers
FROM h LEFT JOIN dup ON h.snapshot_date = dup.snapshot_date
GROUP BY h.snapshot_date
"""
