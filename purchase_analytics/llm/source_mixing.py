"""Mix documents so that each source gives a wanted number of words.

Every document has a hash. A source takes its documents below a threshold of that hash,
found without sorting them: words are summed by source and range of hashes, the range in
which the budget ends is split into finer ones, and so on until it holds few documents.
Those are then taken one by one, in hash order, as long as they fit. Thresholds nest: a
larger budget takes what a smaller one takes (but for the last few documents), and reruns
take the same. Sources whose budget exceeds their words repeat whole passes over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.common import WorkTables, read_table

HASH_BITS = 60
# A range of hashes is split until it holds at most this many documents.
LAST_RANGE = 1_024
# A range starts at ``low`` and spans 2^bits hashes.
IN_RANGE = "shiftright(hash - low, bits) = 0"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source's name for joins and groups, in which null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def document_hash(doc_id: Column, text: Column) -> Column:
    """Where a document stands among all, from 0 to 2^60. Rows equal in id and text stand at one place."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """The words to take from each source: ``key``, ``source_size``, ``target``.

    ``sizes`` has a row (source, key, size) for each document. The sources, by code point and
    null last, have the ``weights`` in turn and divide ``share`` of all words by them. No
    target exceeds ``max_passes`` times the words of its source; what is left over goes to
    the others by weight. Only one row for each source is ever sorted.
    """
    totals = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit to weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after))
    filled = (totals.select("key", "source_size", weight.alias("weight"),
                            (F.col("source_size") * max_passes).alias("limit"))
              .withColumn("level", level)
              .withColumn("full", F.col("limit") <= F.col("weight") * F.col("level")))
    # The first source below its limit knows what is left for it and all after it.
    rest = F.min_by("level", F.when(~F.col("full"), F.col("limit") / F.col("weight"))).over(Window.partitionBy())
    return filled.select("key", "source_size", F.when(F.col("full"), F.col("limit").cast("double"))
                         .otherwise(F.col("weight") * rest).alias("target"))


def _inside(sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    """The documents that stand in their source's range of hashes, with the range."""
    return sizes.select("key", "hash", "size").join(ranges, "key").where(IN_RANGE)


def _narrow(sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Split each range by a histogram of its words, and keep the part in which the budget ends."""
    split = F.least(F.col("bits"), F.greatest(F.lit(1), F.least(
        F.lit(12), F.ceil(F.log2(F.col("documents") * 4 / LAST_RANGE)).cast("int"))))
    finer = ranges.withColumn("finer", F.col("bits") - split)
    part = F.expr("shiftright(hash - low, finer)")
    counted = _inside(sizes, finer).groupBy("key", "low", "finer", "left", part.alias("part")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents"))
    order = Window.partitionBy("key").orderBy("part")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = F.struct("part", "before", "documents")
    ends = F.col("before") + F.col("size") > F.col("left")
    # Rounding may leave a budget that no part exceeds; then it ends in the last one.
    return (counted.withColumn("before", before).groupBy("key", "low", "finer", "left")
            .agg(F.coalesce(F.min(F.when(ends, found)), F.max(found)).alias("at"))
            .select("key", (F.col("low") + F.expr("shiftleft(at.part, finer)")).alias("low"),
                    F.col("finer").alias("bits"), (F.col("left") - F.col("at.before")).alias("left"),
                    F.col("at.documents").alias("documents")))


def _last_documents(sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Which documents of each source's last range to take: those that still fit, in hash order.

    One more follows if that brings the source closer to its target.
    """
    each = _inside(sizes, ranges).groupBy("key", "low", "bits", "left", "hash").agg(F.sum("size").alias("size"))
    gathered = each.groupBy("key", "low", "bits", "left").agg(
        F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("documents"))
    fitted = F.aggregate(
        "documents", F.struct(F.col("left").alias("left"), F.array().cast("array<bigint>").alias("taken")),
        lambda so_far, d: F.when(d["size"] <= so_far["left"], F.struct(
            (so_far["left"] - d["size"]).alias("left"), F.array_append(so_far["taken"], d["hash"]).alias("taken")))
        .otherwise(so_far))
    skipped = F.filter("documents", lambda d: ~F.array_contains(F.col("fitted.taken"), d["hash"]))
    smallest = F.array_min(F.transform(skipped, lambda d: F.struct(d["size"].alias("size"), d["hash"].alias("hash"))))
    closer = F.col("smallest.size") < 2 * F.col("fitted.left")
    return (gathered.withColumn("fitted", fitted).withColumn("smallest", smallest)
            .select("key", "low", "bits", F.when(closer, F.array_append("fitted.taken", F.col("smallest.hash")))
                    .otherwise(F.col("fitted.taken")).alias("taken")))


def mixing_plan(sizes: DataFrame, targets: DataFrame, work: WorkTables) -> DataFrame:
    """How each source meets its target: whole ``passes``, then documents below ``low`` and the ``taken`` ones."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    plan = work.save(targets.withColumns({"passes": F.floor(ratio), "most": F.ceil(ratio)}), "targets")
    ranges = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).join(plan, "key").select(
        "key", F.lit(0).cast("long").alias("low"), F.lit(HASH_BITS).alias("bits"),
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"), "documents")
    wide = (F.col("documents") > LAST_RANGE) & (F.col("bits") > 0)
    for depth in range(HASH_BITS):
        ranges = work.save(ranges, f"ranges-{depth}")
        if ranges.where(wide).isEmpty():
            break
        ranges = _narrow(sizes, ranges.where(wide)).unionByName(ranges.where(~wide))
    return plan.join(_last_documents(sizes, ranges), "key")


def _copies() -> Column:
    extra = F.when(F.col("hash") < F.col("low"), 1).when(
        F.expr(IN_RANGE), F.array_contains("taken", F.col("hash")).cast("int")).otherwise(0)
    return F.least(F.col("passes") + extra, F.col("most")).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """The id, source, hash and number of words of each document."""
    return docs.select("doc_id", "source", source_key(F.col("source")).alias("key"),
                       document_hash(F.col("doc_id"), F.col("text")).alias("hash"),
                       word_count(F.col("text")).alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_passes: int = 2) -> DataFrame:
    """Each document's words and how often the mix takes it: doc_id, source, size, source_size, target, copies.

    ``docs`` needs the columns doc_id, source and text; others are not read. See
    ``source_targets`` for the weights. A null source is a source. Null and blank texts have no
    words and never change what a source gives. Rows equal in doc_id and text are taken
    together. An empty table gives an empty mix.
    """
    work = WorkTables(docs.sparkSession, "source-mixing")
    sizes = work.save(document_sizes(docs), "sizes")
    plan = work.save(mixing_plan(sizes, source_targets(sizes, weights, share, max_passes), work), "plan")
    return sizes.join(plan, "key").select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
