"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what its predecessor kept;
``run`` writes each result as Parquet in the folder all executors share and reads it
back for the next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm import (decontamination, line_dedup, near_dedup, segmentation,
                                    toxicity)
from purchase_analytics.llm.common import NULL_ID, WorkTables, read_table, row_tag


def matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join documents with an operator's (doc, tag, ...) rows; the documents keep their columns."""
    same = ((F.coalesce(F.col("docs.doc_id").cast("long"), F.lit(NULL_ID)) == F.col("found.doc"))
            & (row_tag(F.col("docs.text")) == F.col("found.tag")))
    return docs.alias("docs").join(found.alias("found"), same, how)


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python 500 at a time from here on.

    Whole texts are large rows: the usual 10,000 of them fill tens of megabytes on both
    sides of each task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples don't vote toxic."""
    use_small_batches(spark)
    index = toxicity.fit_index(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(docs, index).where("toxicity.score < 0.5").select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that several of them share; those left without text go."""
    use_small_batches(spark)
    dropped = line_dedup.keep_bitmaps(docs)
    text = F.when(F.col("found.bitmap").isNotNull(), F.col("docs.text").cast("binary"))
    kept = F.coalesce(line_dedup.apply_bitmap(text, F.col("found.bitmap")).cast("string"), F.col("docs.text"))
    cut = matched(docs, dropped, "left").withColumn("kept_text", kept)
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(F.col("found.bitmap").isNull(), F.col("docs.n_chars")).otherwise(F.length("kept_text"))}
    return cut.where(F.col("found.bitmap").isNull() | (F.length(F.trim("kept_text")) > 0)).select(
        *(new.get(c, F.col(f"docs.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    use_small_batches(spark)
    groups = near_dedup.near_duplicates(docs).where("doc = component").select(
        F.col("doc").alias("__doc"), F.col("tag").alias("__tag"))
    keyed = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)),
                              "__tag": row_tag(F.col("text"))})
    # Rows that repeat a document are copies as well.
    return keyed.join(groups, ["__doc", "__tag"], "left_semi").dropDuplicates(["__doc", "__tag"]).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contaminated_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return matched(docs, leaks.select("doc", "tag").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Distinct sampled segmentations of each document in SentencePiece ids."""
    use_small_batches(spark)
    return segmentation.encode_texts(docs, segmentation.Pieces(segmentation.default_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
