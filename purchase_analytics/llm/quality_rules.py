"""Quality rules learned from labelled documents, as an ordered list of threshold tests.

Sequential covering: a rule for poor documents grows by the threshold that separates
best, is pruned on rows it has not seen, and takes away the documents it covers; then
the next rule starts. Each step reads only counts from Spark: labelled rows per
statistic, bin and label. The rules end up as one ordered conditional expression, so
scoring a corpus takes no Python.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import WorkTables, read_table
from purchase_analytics.llm.words import BLANKS, window_hashes, word_array

REPEAT_WINDOW = 8

# Statistics that rules may test, as shares or means, so that length doesn't decide.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
    "mean_word_chars": ("word_chars", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text counts as empty.

    n_words, word_chars, n_symbols, n_capitals, n_marks ('!' and '|'), n_lines with a
    word, n_dup_lines (those equal to an earlier one) and n_repeat_words (words inside
    eight-word windows that occur twice or more in the text).
    """
    def kept(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = read.select(
        "doc_id", word_array(F.col("text")).alias("words"), lines.alias("lines"),
        kept("[^#*$%&|<>]+").alias("n_symbols"), kept("[^\\p{Lu}]+").alias("n_capitals"),
        kept("[^!|]+").alias("n_marks"))
    hashed = split.select("*", window_hashes(F.col("words"), REPEAT_WINDOW).alias("windows"))
    return hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals", "n_marks",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    # Sorted by hash, a repeated window has an equal neighbour.
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    n = F.size(windows)
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.slice(placed["hash"], F.lit(1), n - 1))
    after = F.concat(F.slice(placed["hash"], F.lit(2), n - 1), F.array(F.lit(None).cast("bigint")))
    flagged = F.arrays_zip(placed["hash"].alias("hash"), placed["at"].alias("at"), before.alias("before"),
                           after.alias("after"))
    starts = F.array_sort(F.transform(
        F.filter(flagged, lambda w: (w["hash"] == w["before"]) | (w["hash"] == w["after"])), lambda w: w["at"]))
    # Each start adds the words up to the next one, eight at most; the end reached is carried along.
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["words"] + at + REPEAT_WINDOW - F.greatest(at, seen["end"])).alias("words"),
            (at + REPEAT_WINDOW).alias("end")), lambda seen: seen["words"])
    return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0)).otherwise(covered).cast("long")


def fails_base_rules(stats: DataFrame) -> Column:
    """Too short, or made of repeated passages for over 30 percent."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def learn_rules(labelled: DataFrame, features: list[str], bins: int = 32, max_rules: int = 8,
                max_tests: int = 3, min_precision: float = 0.9) -> list[list[tuple[str, str, float]]]:
    """Rules that cover rows with ``poor`` = 1: lists of (feature, "<=" or ">", threshold).

    ``labelled`` has numeric features and ``fold``; rows of fold 0 prune, the others grow
    the rules. Thresholds are quantiles of each feature. Ties between tests go to the
    earlier feature and the lower threshold. Without poor rows there are no rules.
    """
    cuts = labelled.agg(*(F.percentile_approx(f, [i / bins for i in range(1, bins)], 10_000).alias(f)
                          for f in features), F.sum("poor").alias("poor"), F.count("*").alias("all")).first()
    if not cuts["poor"]:
        return []
    cuts = {f: sorted(set(cuts[f] or [])) for f in features}

    def passes(test) -> Column:
        feature, sign, threshold = test
        return F.col(feature) <= threshold if sign == "<=" else F.col(feature) > threshold

    def covered(rule) -> Column:
        out = F.lit(True)
        for test in rule:
            out = out & passes(test)
        return out

    def tests(rows: DataFrame):
        """(poor, good) counts of every possible test on the rows."""
        bin_of = [F.struct(F.lit(f).alias("feature"), sum(
            ((F.col(f) > c).cast("int") for c in cuts[f]), F.lit(0)).alias("bin")) for f in features]
        counts = rows.select("poor", F.explode(F.array(*bin_of)).alias("b")).groupBy(
            "b.feature", "b.bin").agg(F.sum("poor").alias("p"), F.sum(1 - F.col("poor")).alias("n")).collect()
        for f in features:
            at = {r["bin"]: (r["p"], r["n"]) for r in counts if r["feature"] == f}
            total = [sum(v[i] for v in at.values()) for i in (0, 1)]
            low = [0, 0]
            for i, threshold in enumerate(cuts[f]):
                low = [a + b for a, b in zip(low, at.get(i, (0, 0)))]
                yield (f, "<=", threshold), *low
                yield (f, ">", threshold), total[0] - low[0], total[1] - low[1]

    rules, left = [], labelled
    while len(rules) < max_rules:
        growing, rule = left.where("fold != 0"), []
        base = growing.agg(F.sum("poor").alias("p"), F.sum(1 - F.col("poor")).alias("n")).first()
        p0, n0 = base["p"] or 0, base["n"] or 0
        while p0 and n0 and len(rule) < max_tests:
            gain, test, p, n = max(
                ((p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))), t, p, n)
                 for t, p, n in tests(growing.where(covered(rule))) if p), key=lambda x: x[0], default=(0, None, 0, 0))
            if gain <= 1e-9:
                break
            rule.append(test)
            p0, n0 = p, n
        if not rule:
            break
        # Drop last tests as long as that doesn't hurt on the rows kept back.
        held = left.where("fold = 0").agg(*(
            F.sum((covered(rule[:k]) & (F.col("poor") == label)).cast("int")).alias(f"{name}{k}")
            for k in range(1, len(rule) + 1) for name, label in (("p", 1), ("n", 0)))).first()
        counts = [(held[f"p{k}"] or 0, held[f"n{k}"] or 0) for k in range(1, len(rule) + 1)]
        best = max(range(len(rule)), key=lambda k: ((counts[k][0] - counts[k][1]) / max(1, sum(counts[k])),
                                                    counts[k][0], -k))
        p, n = counts[best]
        if p < min_precision * (p + n) or not p:
            break
        rules.append(rule[:best + 1])
        left = left.where(~covered(rules[-1]))
    return rules


def verdict(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The decision list as a conditional expression: false at the first rule that applies."""
    cases = []
    for rule in rules:
        tests = [f"{feature} {sign} {threshold!r}D" for feature, sign, threshold in rule]
        cases.append(f"WHEN {' AND '.join(tests)} THEN false")
    return F.expr(f"CASE {' '.join(cases)} ELSE true END" if cases else "true")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document, whether it fails the base rules, and whether to keep it.

    The rules are learned from all labelled documents (``quality`` 0 or 1; other labels
    are left out); without poor ones among them only the base rules apply. Every input
    row gives one row; null and empty texts have no words and fail.
    """
    work = WorkTables(docs.sparkSession, "quality-rules")
    stats = work.save(text_statistics(docs), "statistics")
    shares = stats.withColumns({name: F.coalesce(F.try_divide(a, b), F.lit(0.0))
                                for name, (a, b) in SHARES.items()})
    labelled = work.save(
        shares.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").select(
            *SHARES, (1 - F.col("quality")).alias("poor"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold")),
        "labelled")
    rules = learn_rules(labelled, list(SHARES))
    failed = fails_base_rules(shares)
    return shares.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its statistics, the base rules' result, and the learned rules' verdict."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *SHARES)
