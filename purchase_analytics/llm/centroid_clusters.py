"""Exact k-means over whole-number vectors, by dictionaries of their parts.

Vectors are cut into pairs of components. A chunk of vectors stores each distinct pair once
and refers to it by a code, which loses nothing. A round works out the distances of the
distinct pairs to all centroids, and a vector's distance is the sum over its codes. Sums for
the next centroids come from counting codes in the same way. Spark spreads the chunks; only
the centroids and their sums pass through the driver, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.common import WorkTables, read_table

# Components beyond this, either way, count as this: squared distances then fit 64 bits.
LARGEST = 1 << 27
# Vectors in a chunk; codes of distinct pairs then fit 16 bits.
CHUNK = 16_384
PART = 2

CHUNK_TYPE = "ids array<bigint>, codes binary, parts binary, sizes array<int>"


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite, F.lit(False))


def whole_numbers(values: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The codes of each vector, the distinct parts they stand for, and the number of parts in each place."""
    codes, parts = [], []
    for at in range(0, vectors.shape[1], PART):
        both = (vectors[:, at] + LARGEST) * (2 * LARGEST + 1) + vectors[:, at + 1] + LARGEST
        distinct, code = np.unique(both, return_inverse=True)
        codes.append(code.astype(np.uint16))
        parts.append(np.stack([distinct // (2 * LARGEST + 1), distinct % (2 * LARGEST + 1)], axis=1) - LARGEST)
    return np.stack(codes, axis=1), np.concatenate(parts), [len(p) for p in parts]


def chunks(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """Dictionary-encoded chunks of the rows (id, vector)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list, np.ndarray]] = []

        def flush():
            codes, parts, sizes = encode(np.concatenate([v for _, v in held]))
            return pa.record_batch([
                pa.array([[i for ids, _ in held for i in ids]], pa.list_(pa.int64())), pa.array([codes.tobytes()]),
                pa.array([parts.astype(np.int32).tobytes()]), pa.array([sizes], pa.list_(pa.int32()))],
                names=["ids", "codes", "parts", "sizes"])

        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                some = batch.slice(at, CHUNK)
                if sum(len(ids) for ids, _ in held) + some.num_rows > CHUNK:
                    yield flush()
                    held = []
                flat = some.column(1).flatten().to_numpy(zero_copy_only=False)
                held.append((some.column(0).to_pylist(), whole_numbers(flat, scale).reshape(-1, width)))
        if held:
            yield flush()

    return vectors.mapInArrow(pack, CHUNK_TYPE)


class Chunk:
    """A stored chunk and what a round asks of it."""

    def __init__(self, codes: bytes, parts: bytes, sizes: list[int]):
        self.parts = np.frombuffer(parts, np.int32).reshape(-1, PART).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.place = np.repeat(np.arange(len(sizes)), sizes)
        self.codes = np.frombuffer(codes, np.uint16).reshape(-1, len(sizes)) + self.starts

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equals, and the squared distance."""
        cut = centroids.reshape(len(centroids), -1, PART)
        of_parts = sum((self.parts[:, i, None] - cut[:, self.place, i].T) ** 2 for i in range(PART))
        distances = np.zeros((len(self.codes), len(centroids)), np.int64)
        for column in self.codes.T:
            distances += of_parts[column]
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The sums of the components and the number of vectors in each cluster."""
        seen = np.bincount((cluster[:, None] * len(self.parts) + self.codes).ravel(), minlength=k * len(self.parts))
        weighted = seen.reshape(k, -1, 1) * self.parts
        return np.add.reduceat(weighted, self.starts, axis=1).reshape(k, -1), np.bincount(cluster, minlength=k)


def _stored_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, Chunk]]:
    for batch in batches:
        for ids, codes, parts, sizes in zip(*batch.columns):
            yield ids, Chunk(codes.as_py(), parts.as_py(), sizes.as_py())


def next_centroids(stored: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The rounded-down means of the vectors nearest to each centroid; empty ones stay."""
    k, now = len(centroids), np.array(centroids, np.int64)

    def add(batches):
        for _, chunk in _stored_chunks(batches):
            sums, members = chunk.sums(chunk.nearest(now)[0], k)
            filled = np.flatnonzero(members)
            yield pa.record_batch([
                pa.array(filled, pa.int32()), pa.array(members[filled], pa.int64()),
                pa.array(sums[filled].tolist(), pa.list_(pa.int64()))], names=["cluster", "members", "sums"])

    # One row for each cluster and chunk; the sums may outgrow 64 bits over all chunks.
    each = stored.mapInArrow(add, "cluster int, members bigint, sums array<bigint>")
    total = each.groupBy("cluster").agg(
        F.sum("members").alias("members"),
        F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(now.shape[1]))).alias("sums"))
    moved = {r["cluster"]: [int(s) // r["members"] for s in r["sums"]] for r in total.collect()}
    return [moved.get(c, old) for c, old in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: float = 64,
                    seed: str = "1") -> tuple[DataFrame, list[list[int]]]:
    """The cluster of each vector (vec_id, cluster, distance) and the final centroids.

    ``vectors`` has the columns vec_id and embedding. Components are multiplied by ``scale``
    and rounded down. The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id``; fewer vectors give fewer clusters, and no vector gives none. Vectors of
    another width, null ones and those with null or infinite components are left out. Repeated
    rows count as often as they occur, and one of them can start several clusters.
    """
    if width % PART:
        raise ValueError(f"vectors need a multiple of {PART} components, not {width}")
    work = WorkTables(vectors.sparkSession, "centroid-clusters")
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        usable(F.col("embedding"), width))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "embedding").limit(k).collect()
    centroids = [whole_numbers(np.array(r["embedding"]), scale).tolist() for r in first]
    stored = work.save(chunks(kept, width, scale), "chunks")
    for _ in range(rounds if centroids else 0):
        centroids = next_centroids(stored, centroids)
    final = np.array(centroids, np.int64)

    def assign(batches):
        for ids, chunk in _stored_chunks(batches):
            cluster, distance = chunk.nearest(final)
            yield pa.record_batch([ids.values, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                  names=["vec_id", "cluster", "distance"])

    return work.save(stored.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters"), centroids


def run_centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster and distance, the inertia of the cluster and of all, and the centroid's digest."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digests = spark.createDataFrame(
        [(c, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids)],
        "cluster int, centroid_sha256 string")
    # One row for each cluster.
    clusters = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
                .join(F.broadcast(digests), "cluster"))
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
