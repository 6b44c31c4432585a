"""Shared pieces of the corpus operators: row identity, work tables, span arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.session import new_work_dir

# A null doc_id takes part as the smallest id there is.
NULL_ID = -(2 ** 63)

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_tag(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(text)


def identified(docs: DataFrame) -> DataFrame:
    """The id and text of each row under internal names: ``doc``, ``tag``, ``body`` (bytes).

    Rows that repeat both doc_id and text are one document to the operators and
    all get its result.
    """
    text = F.col("text")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"),
        row_tag(text).alias("tag"),
        text.cast("binary").alias("body"))


def original_id(doc: Column) -> Column:
    """The doc_id as it came, with the stand-in for null undone."""
    return F.when(doc != F.lit(NULL_ID), doc)


class WorkTables:
    """Intermediate Parquet tables of one run, in the folder all executors share."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back: later steps don't recompute them."""
        path = f"{self.root}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


# Rows of one key that always go to one task.
ROWS_TOGETHER = 10_000


def join_spread(rows: DataFrame, keys: DataFrame, on: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with stored ``keys``, dealing the rows of frequent keys out to several tasks.

    ``keys`` holds each value of ``on`` once, with the number of its rows in ``size``.
    Values with more than a thousandth of all matched rows are split. There are fewer than
    a thousand of them at any size of the corpus, so every task can know them.
    """
    total = keys.agg(F.sum(size)).first()[0] or 0
    parts = F.ceil(F.col(size) / max(ROWS_TOGETHER, total / 1_000)).cast("int")
    frequent = keys.where(parts > 1).select(*on, parts.alias("__parts"))
    dealt = rows.join(F.broadcast(frequent), on, "left").withColumn(
        "__part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("__parts", F.lit(1))).cast("int")).drop("__parts")
    copies = keys.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, [*on, "__part"], how).drop("__part")


def arrow_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema,
               rows_of: Callable[..., None], flush_at: int = 200_000,
               at_end: Callable[[list[list]], None] | None = None) -> Iterator[pa.RecordBatch]:
    """Feed each input row to ``rows_of(out, *values)``, which appends to the column lists ``out``.

    ``at_end(out)`` adds what is left after the last row.
    """
    out: list[list] = [[] for _ in schema]
    for batch in batches:
        for values in zip(*(column.to_pylist() for column in batch.columns)):
            rows_of(out, *values)
            if len(out[0]) >= flush_at:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)
                out = [[] for _ in schema]
    if at_end:
        at_end(out)
    if out[0]:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by half-open spans; touching spans become one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]]))
    return starts[fresh], stops[np.append(fresh[1:], len(starts)) - 1]


def without_spans(body: bytes, starts: list[int], stops: list[int]) -> bytes:
    """The bytes outside sorted, disjoint spans."""
    return b"".join(body[a:b] for a, b in zip([0, *stops], [*starts, len(body)]))


CUT_TYPE = "struct<kept binary, n_removed bigint, n_spans bigint, starts array<int>, stops array<int>>"


def cut_documents(docs: DataFrame, spans: DataFrame,
                  runs_of: Callable[..., tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Take the spans (doc, tag, start, stop, ...) out of ``identified`` documents.

    ``runs_of(text, starts, stops, ...)`` turns the spans of one text into the sorted,
    disjoint runs to remove; further columns of ``spans`` follow as lists. Without it,
    spans are merged. Adds ``cut``: the remaining bytes, how many went, and the maximal
    removed runs.
    """
    runs_of = runs_of or (lambda text, starts, stops: merge_spans(np.asarray(starts, np.int64),
                                                                  np.asarray(stops, np.int64)))

    @F.pandas_udf(CUT_TYPE)
    def cut(body, *columns):
        import pandas as pd

        rows = []
        for text, *values in zip(body, *columns):
            if values[0] is None or text is None:
                rows.append((None, 0, 0, [], []))
                continue
            a, b = runs_of(text, *values)
            rows.append((without_spans(text, a.tolist(), b.tolist()), int((b - a).sum()), len(a),
                         a.tolist(), b.tolist()))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans", "starts", "stops"])

    values = [c for c in spans.columns if c not in ("doc", "tag")]
    per_doc = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct(*values)).alias("spans"))
    joined = docs.join(per_doc, ["doc", "tag"], "left")
    # Only texts that lose something travel to Python.
    hit = F.when(F.col("spans").isNotNull(), F.col("body"))
    return joined.withColumn("cut", cut(hit, *(F.col(f"spans.{c}") for c in values))).select(
        "doc", "tag", "body",
        F.coalesce("cut.kept", "body", F.lit(b"")).alias("kept"),
        F.col("cut.n_removed").alias("n_removed"), F.col("cut.n_spans").alias("n_spans"),
        F.col("cut.starts").alias("starts"), F.col("cut.stops").alias("stops"))


def cut_digest(cut: DataFrame) -> DataFrame:
    """One row per document with sizes and the digest of what is left."""
    return cut.select(
        original_id(F.col("doc")).alias("doc_id"),
        F.coalesce(F.length("body"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans",
        F.sha2(F.col("kept"), 256).alias("kept_sha256"))
