"""Toxicity of texts, voted by their nearest labelled examples.

Examples and texts are TF-IDF vectors over stems (the first five letters of a word)
that go along with the label. The index keeps, for each stem, the examples that have
it, in blocks with the largest weight of each block. Blocks are searched in the order
of the best cosine they could hold, until no block can beat the neighbours found: the
result is exact. Neighbours vote by their cosine, along with one vote at the rate of
toxic examples that have no indexed stem.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purchase_analytics.llm.common import arrow_rows, read_table

# Labelled rows used as examples, at most about this many; all documents count for the rest.
EXAMPLES = 50_000
# What a stem must tell about the label, as its log-likelihood ratio for each example. Weaker
# ones say little, and as labels grow more and more of them are significant all the same.
STRENGTH = 0.005
NEIGHBOURS = 25
BLOCK = 128

STEM = re.compile(r"(\w{1,5})\w*")


def stems(text: str | None) -> list[str]:
    return STEM.findall((text or "").lower())


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` labelled rows at most, the same ones each time: doc_id, toxic."""
    rows = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def stem_counts(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Documents with each stem: in all, and in how many surroundings among clean and toxic examples.

    The surroundings are the three stems on each side of its first use in an example.
    They differ between texts written apart and are the same in copies, which so count once.
    """
    schema = pa.schema([("stem", pa.string()), ("toxic", pa.int32()), ("place", pa.int64()), ("n", pa.int64())])

    def count(batches):
        seen: Counter = Counter()

        def rows_of(out, text, label):
            found = stems(text)
            seen.update(set(found))
            if label is None:
                return
            first = {stem: at for at, stem in reversed(list(enumerate(found)))}
            places = [xxhash.xxh3_64_intdigest(" ".join(found[max(0, at - 3):at + 4])) >> 1 for at in first.values()]
            for column, values in zip(out, (first, [label] * len(first), places, [0] * len(first))):
                column.extend(values)

        yield from arrow_rows(batches, schema, rows_of)
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.nulls(len(seen), pa.int32()),
                               pa.nulls(len(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], schema=schema)

    rows = docs.join(F.broadcast(examples), "doc_id", "left").select("text", F.col("toxic").cast("int"))
    return (rows.mapInArrow(count, "stem string, toxic int, place bigint, n bigint")
            .groupBy("stem", "toxic", "place").agg(F.sum("n").alias("n"))
            .groupBy("stem").agg(F.sum("n").alias("n"), F.count_if(F.col("toxic") == 0).alias("clean"),
                                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def indexed_stems(counts: DataFrame, n_docs: int, n_clean: int, n_toxic: int) -> dict[str, float]:
    """Stems that tell toxic examples from clean ones, and not by chance, with their IDF.

    Each of them takes several toxic examples, so the bound on examples is one on stems too.
    """
    if not n_clean or not n_toxic:
        return {}
    rate = n_toxic / (n_clean + n_toxic)
    toxic = F.col("toxic").cast("double")
    held = toxic + F.col("clean")
    surprise = 2 * (toxic * F.log(toxic / (held * rate)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (held * (1 - rate)))).otherwise(0))
    least = max(20, STRENGTH * (n_clean + n_toxic))
    rows = counts.where("toxic > 0").where((toxic > held * rate) & (surprise > least)).orderBy("stem").collect()
    return {r["stem"]: log((1 + n_docs) / (1 + r["n"])) + 1 for r in rows}


def vector(text: str | None, idf: dict[str, float]) -> dict[str, float]:
    """The normalised TF-IDF weights of the indexed stems in a text."""
    counts = Counter(s for s in stems(text) if s in idf)
    weights = {s: (1 + log(n)) * idf[s] for s, n in counts.items()}
    norm = sqrt(sum(w * w for w in weights.values()))
    return {s: w / norm for s, w in sorted(weights.items())}


class BlockMaxIndex:
    """Postings of examples by stem, with the largest weight in each block of examples."""

    def __init__(self, examples: list[tuple[int, int, dict[str, float]]], idf: dict[str, float], base: float):
        # Similar examples side by side make blocks whose bounds tell more.
        examples = sorted(examples, key=lambda e: (sorted(e[2], key=lambda s: (-e[2][s], s)), e[0]))
        self.idf, self.base = idf, base
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], np.float64)
        self.blocks = -(-len(examples) // BLOCK)
        postings: dict[str, list] = {}
        for at, (_, _, weights) in enumerate(examples):
            for stem, weight in weights.items():
                postings.setdefault(stem, []).append((at, weight))
        self.postings = {}
        for stem, found in postings.items():
            at, weight = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            top = np.zeros(self.blocks)
            np.maximum.at(top, at // BLOCK, weight)
            self.postings[stem] = (at, weight, at // BLOCK, top)

    def nearest(self, query: dict[str, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k examples nearest to the query; ties go to the first ones."""
        terms = [(w, *self.postings[s]) for s, w in query.items() if s in self.postings]
        if not terms:
            return np.empty(0, np.int64), np.empty(0)
        bounds = sum(w * top for w, _, _, _, top in terms)
        places, scores = np.empty(0, np.int64), np.empty(0)
        order, done, some = np.argsort(-bounds, kind="stable"), 0, 4
        while done < len(order):
            bound = bounds[order[done]]
            if bound <= 0 or len(scores) == k and bound < scores[-1] - 1e-12:
                break
            # Ever more blocks at once, so that a text no block can be ruled out for takes few steps.
            wanted = np.zeros(self.blocks, bool)
            wanted[order[done:done + some]] = True
            done, some = done + some, some * 2
            found = np.zeros(len(self.ids))
            for w, at, weight, block, _ in terms:
                part = wanted[block]
                found[at[part]] += w * weight[part]
            hit = np.flatnonzero(found)
            places, scores = np.concatenate([places, hit]), np.concatenate([scores, found[hit]])
            best = np.lexsort((places, -scores.round(12)))[:k]
            places, scores = places[best], scores[best]
        return places, scores

    def score(self, query: dict[str, float]) -> tuple[float, list[int]]:
        """The share of toxic votes, and the ids of the nearest examples."""
        places, cosines = self.nearest(query, NEIGHBOURS)
        votes = float((cosines * self.labels[places]).sum()) + self.base
        return min(1.0, votes / (float(cosines.sum()) + 1)), self.ids[places[:3]].tolist()


def fit_index(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> BlockMaxIndex:
    """Choose stems from all documents and index the labelled examples that have them.

    ``limit`` bounds the examples; only they are gathered, as small vectors. Labels
    other than 0 and 1 are left out, and a doc_id with several labels is toxic if one
    says so. Without toxic examples every text scores 0. Of the documents, doc_id and text
    are read.
    """
    docs = docs.select("doc_id", "text")
    examples = sample_labels(labels, limit)
    texts = (docs.join(F.broadcast(examples), "doc_id").groupBy("toxic", F.xxhash64("text")).count()
             .groupBy("toxic").agg(F.sum("count").alias("rows"), F.count("*").alias("distinct")))
    sizes = {r["toxic"]: (r["rows"], r["distinct"]) for r in texts.collect()}
    (clean, clean_texts), (toxic, toxic_texts) = sizes.get(0, (0, 0)), sizes.get(1, (0, 0))
    idf = indexed_stems(stem_counts(docs, examples), docs.count(), clean_texts, toxic_texts)
    if not idf:
        return BlockMaxIndex([], {}, toxic / max(1, clean + toxic))

    def vectors(batches):
        for batch in batches:
            rows = [(i, y, v) for i, y, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                 (vector(t, idf) for t in batch.column(2).to_pylist())) if v]
            yield pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([list(r[2].items()) for r in rows], pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "toxic", "weights"])

    found = docs.join(F.broadcast(examples), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        vectors, "doc_id bigint, toxic int, weights map<string,double>").collect()
    plain = (toxic - sum(r["toxic"] for r in found)) / max(1, clean + toxic - len(found))
    return BlockMaxIndex([(r["doc_id"], r["toxic"], r["weights"]) for r in found], idf, plain)


def score_texts(docs: DataFrame, index: BlockMaxIndex) -> DataFrame:
    """The documents, all columns kept, with ``toxicity`` (score, nearest example ids, stems found).

    Null and empty texts score at the rate of toxic examples without indexed stems. An
    input column named ``toxicity`` is replaced.
    """
    def score(text):
        import pandas as pd

        known: dict[tuple, tuple] = {}
        rows = []
        for t in text:
            query = vector(t, index.idf)
            key = tuple(query.items())
            if key not in known:
                known[key] = index.score(query)
            rows.append((*known[key], list(query)))
        return pd.DataFrame(rows, columns=["score", "nearest", "stems"])

    kind = StructType.fromDDL("score double, nearest array<bigint>, stems array<string>")
    return docs.withColumn("toxicity", F.pandas_udf(score, kind)("text"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, whose label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its score, and the evidence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_texts(docs, fit_index(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.nearest", "toxicity.stems")
