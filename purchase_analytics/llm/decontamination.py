"""Passages of documents that match an item of an evaluation benchmark.

A window of a document is as long as the item it is held against, and lines up with
it at a shared run of words. Each window and item has a 64-bit SimHash fingerprint.
An index over pieces of the fingerprints finds every pair within a Hamming radius:
with one more piece than the radius, such a pair agrees in a piece at least. The
similarity of the pairs found is then taken from all their shingles.

Everything here is a DataFrame expression. Arrays are unrolled with the outer forms of
explode: the plain ones add a filter on the array, which computes it once more per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import NULL_ID, WorkTables, original_id, read_table, row_tag
from purchase_analytics.llm.words import window_hashes, word_array

WORDS_EACH = 5

# Two texts with similarity 0.8 differ in about 10 of 64 bits, and in over 20 in one case of 5,000.
RADIUS = 20

# Benchmark shingles that are sent to every task at once: about 100 MB.
SHINGLES_PER_BLOCK = 2_000_000


def fingerprint(shingles: Column) -> Column:
    """SimHash: bit i is set if it is set in most of the hashes, repeated ones counting each time."""
    def bit(at: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.call_function(
            "shiftright", h, at).bitwiseAND(F.lit(1)).cast("int"))
        return (2 * ones > F.size(shingles)).cast("long")
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda bits, at: F.shiftleft(bits, 1).bitwiseOR(bit(at)))


def pieces(bits: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 numbered pieces."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.shiftrightunsigned(bits, a).bitwiseAND(F.lit(2 ** (b - a) - 1)) * 64 + i
        for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each item with its number of words and its shingles."""
    words = word_array(F.lower("text"))
    return (benchmark.select(F.col("item_id").alias("item"), words.alias("words"))
            .select("item", F.size("words").alias("size"), window_hashes(F.col("words"), WORDS_EACH)
                    .alias("item_shingles"))
            .where("size > 0"))


def aligned_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of an item's length that put a shared shingle where the item has it."""
    places = items.select("size", F.posexplode_outer("item_shingles").alias("item_at", "shingle")).distinct()
    found = docs.select("doc", "tag", "shingles", F.posexplode_outer("shingles").alias("at", "shingle")).join(
        F.broadcast(places), "shingle")
    last = F.greatest(F.size("shingles") + (WORDS_EACH - 1) - F.col("size"), F.lit(0))
    start = F.least(F.greatest(F.col("at") - F.col("item_at"), F.lit(0)), last)
    return (found.select("doc", "tag", "size", start.alias("start"), F.slice(
                "shingles", start + 1, F.greatest(F.col("size") - (WORDS_EACH - 1), F.lit(1))).alias("window"))
            .dropDuplicates(["doc", "tag", "size", "start"]))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The best matching passage for each document and benchmark item it contains.

    Similarity is the weighted Jaccard similarity of five-word shingles, each weighing
    as often as it occurs, with letters lower-cased. Passages of at least ``threshold``
    count. Null, empty and blank texts match nothing; a text of fewer than five words
    is one shingle and matches only as a whole. Rows that repeat doc_id and text are
    one document; a null doc_id or item_id stays null.

    Returns doc, tag, item_id, similarity, first_word and n_words.
    """
    hashed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"), row_tag(F.col("text")).alias("tag"),
        word_array(F.lower("text")).alias("words")).select(
        "doc", "tag", window_hashes(F.col("words"), WORDS_EACH).alias("shingles"))
    # Saved, because filters on a computed array would be pushed below it and compute it again.
    items = WorkTables(docs.sparkSession, "decontamination").save(
        benchmark_items(benchmark).withColumn("item_bits", fingerprint(F.col("item_shingles"))), "items")
    total = items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    blocks = max(1, -(-total // SHINGLES_PER_BLOCK))
    windows = reduce(DataFrame.unionAll, (
        aligned_windows(hashed, items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i))
        for i in range(blocks)))
    if blocks > 1:
        windows = windows.dropDuplicates(["doc", "tag", "size", "start"])

    index = items.select("*", F.explode_outer(pieces(F.col("item_bits"))).alias("piece"))
    near = (windows.withColumn("bits", fingerprint(F.col("window")))
            .select("*", F.explode_outer(pieces(F.col("bits"))).alias("piece"))
            .join(index, ["size", "piece"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .dropDuplicates(["doc", "tag", "size", "start", "item"]))

    pair = ["doc", "tag", "start", "size", "item", "n_window", "n_item"]
    counted = near.select("doc", "tag", "start", "size", "item", F.size("window").alias("n_window"),
                          F.size("item_shingles").alias("n_item"), F.explode_outer("window").alias("shingle")).groupBy(
        *pair, "shingle").agg(F.count("*").alias("n"))
    weights = items.select("item", F.explode_outer("item_shingles").alias("shingle")).groupBy(
        "item", "shingle").agg(F.count("*").alias("m"))
    same_item = F.col("counted.item").eqNullSafe(F.col("weights.item"))
    shared = (counted.alias("counted").join(
        weights.alias("weights"), same_item & (F.col("counted.shingle") == F.col("weights.shingle")))
        .groupBy(*(F.col(f"counted.{c}") for c in pair)).agg(F.sum(F.least("n", "m")).alias("shared")))
    similarity = F.col("shared") / (F.col("n_window") + F.col("n_item") - F.col("shared"))
    return (shared.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)
            .groupBy("doc", "tag", F.col("item").alias("item_id"))
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best"))
            .select("doc", "tag", "item_id", "best.similarity",
                    (-F.col("best.before")).alias("first_word"), F.col("best.size").alias("n_words")))


def run_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the item, its place and the similarity."""
    found = contaminated_passages(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "benchmark"))
    return found.select(original_id(F.col("doc")).alias("doc_id"), "item_id", "similarity",
                        "first_word", "n_words")
