"""Repeated passages, found by cutting texts into content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where the hash of the
last 32 bytes falls under a threshold. Ends thus depend on nearby content only, so
text inserted before a passage doesn't change the chunks inside it.

Chunks are range-partitioned by digest and place, so that even one found everywhere
is dealt over many tasks. In that order each copy follows the one before it, and is
compared with it alone: where a run of copied chunks ends, the match grows byte by
byte to the true ends of the passage. The first occurrence of a passage stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.common import (WorkTables, arrow_rows, cut_digest, cut_documents,
                                           identified, merge_spans, read_table)

# One random-looking number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i]), seed=17) for i in range(256)], np.uint32)
WINDOW = 32

# How far a match may grow beyond its chunks on either side. The next chunk differs, and
# few chunks are this long.
REACH = 256

CHUNK_COLUMNS = "digest bigint, digest2 int, doc bigint, tag bigint, start int, stop int"
CHUNK_SCHEMA = pa.schema([("digest", pa.int64()), ("digest2", pa.int32()), ("doc", pa.int64()),
                          ("tag", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
COPY_COLUMNS = "kind int, " + CHUNK_COLUMNS + ", from_doc bigint, from_tag bigint, from_start int"
COPY_SCHEMA = pa.schema([("kind", pa.int32()), *CHUNK_SCHEMA, ("from_doc", pa.int64()),
                         ("from_tag", pa.int64()), ("from_start", pa.int32())])
FIRST, LAST, COPY = 0, 1, 2

SPAN_COLUMNS = "doc bigint, tag bigint, start int, stop int, before binary, after binary"
SPAN_SCHEMA = pa.schema([("doc", pa.int64()), ("tag", pa.int64()), ("start", pa.int32()),
                         ("stop", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: sum of GEAR[byte] << age over the last 32 bytes."""
    hashes = GEAR[data]
    span = 1
    while span < WINDOW:
        doubled = hashes.copy()
        doubled[span:] += hashes[:-span] << np.uint32(span)
        hashes, span = doubled, 2 * span
    return hashes


def chunk_ends(body: bytes, smallest: int, spread: int, largest: int) -> list[int]:
    """Where the chunks of a text end; ends lie ``smallest + spread`` bytes apart on average."""
    if not body:
        return []
    candidates = np.flatnonzero(gear_hashes(np.frombuffer(body, np.uint8)) < 2 ** 32 // spread) + 1
    ends, last = [], 0
    for end in [*candidates.tolist(), len(body)]:
        if end - last < smallest and end < len(body):
            continue
        while end - last > largest:
            last += largest
            ends.append(last)
        if end > last:
            ends.append(end)
            last = end
    return ends


def chunks(docs: DataFrame, smallest: int = 24, spread: int = 24, largest: int = 2048) -> DataFrame:
    """The chunks of each text with a 96-bit digest and byte positions."""
    def cut(batches):
        def rows_of(out, doc, tag, body):
            ends = chunk_ends(body, smallest, spread, largest)
            starts = [0, *ends[:-1]]
            digests = [xxhash.xxh3_128_digest(body[a:b]) for a, b in zip(starts, ends)]
            words = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            out[0].extend(words[:, 0].tolist())
            out[1].extend(words[:, 1].astype(np.int32).tolist())
            out[2].extend([doc] * len(ends))
            out[3].extend([tag] * len(ends))
            out[4].extend(starts)
            out[5].extend(ends)
        return arrow_rows(batches, CHUNK_SCHEMA, rows_of)

    return docs.where(F.length("body") > 0).mapInArrow(cut, CHUNK_COLUMNS)


def follow_copies(batches):
    """Name for each copied chunk of a sorted partition the copy before it.

    The partition's first and last rows are also returned, to link it with its neighbours.
    """
    def rows(kind, values, source):
        columns = [np.full(values.shape[1], kind), *values, *source[2:5]]
        return pa.record_batch([pa.array(c).cast(f.type) for c, f in zip(columns, COPY_SCHEMA)],
                               schema=COPY_SCHEMA)

    last = None
    for batch in batches:
        values = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)
        if not values.shape[1]:
            continue
        if last is None:
            last = values[:, :1]
            yield rows(FIRST, last, last)
            values = values[:, 1:]
        values = np.concatenate([last, values], axis=1)
        here, before = values[:, 1:], values[:, :-1]
        # Repeated rows of one document have the same place and are no copies.
        copied = (here[:2] == before[:2]).all(axis=0) & (here[2:5] != before[2:5]).any(axis=0)
        if copied.any():
            yield rows(COPY, here[:, copied], before[:, copied])
        last = values[:, -1:]
    if last is not None:
        yield rows(LAST, last, last)


def copied_chunks(docs: DataFrame, work: WorkTables) -> DataFrame:
    """Every chunk that has an earlier copy: doc, tag, start, stop and the place of that copy."""
    key = ["digest", "digest2", "doc", "tag", "start"]
    # The number is only an upper bound; it is wide enough to deal out a frequent chunk.
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 12)
    ranged = chunks(docs).repartitionByRange(partitions, *key).sortWithinPartitions(*key)
    seen = work.save(ranged.mapInArrow(follow_copies, COPY_COLUMNS), "copies")
    # Two rows for each partition: a first row continues the last one of the partition before.
    order = Window.partitionBy("digest", "digest2").orderBy("doc", "tag", "start", "kind")
    linked = (seen.where(F.col("kind") != COPY)
              .withColumn("source", F.lag(F.struct("doc", "tag", "start")).over(order))
              .where((F.col("kind") == FIRST) & F.col("source").isNotNull()))
    place = ["doc", "tag", "start", "stop"]
    return seen.where(F.col("kind") == COPY).select(*place, "from_doc", "from_tag", "from_start").unionAll(
        linked.select(*place, "source.doc", "source.tag", "source.start"))


def with_surroundings(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Copied chunks as spans; those at the ends of a run carry the bytes beside their earlier copy."""
    order = Window.partitionBy("doc", "tag").orderBy("start")
    source = F.struct("from_doc", "from_tag", F.col("start") - F.col("from_start"))
    runs = (copies.withColumn("source", source)
            .withColumn("begins", ~F.coalesce((F.lag("stop").over(order) == F.col("start"))
                                              & (F.lag("source").over(order) == F.col("source")), F.lit(False)))
            .withColumn("ends", ~F.coalesce((F.lead("start").over(order) == F.col("stop"))
                                            & (F.lead("source").over(order) == F.col("source")), F.lit(False))))
    edges = F.col("begins") | F.col("ends")
    inner = runs.where(~edges).select("doc", "tag", "start", "stop", F.lit(None).cast("binary").alias("before"),
                                      F.lit(None).cast("binary").alias("after"))
    # Each chunk is the source of one copy at most, so a text has no more requests than chunks.
    asked = (runs.where(edges).groupBy(F.col("from_doc").alias("doc"), F.col("from_tag").alias("tag"))
             .agg(F.collect_list(F.struct("doc", "tag", "start", "stop", "from_start", "begins", "ends"))
                  .alias("asked")))

    def look_up(batches):
        def rows_of(out, body, asked):
            for a in asked:
                first, last = a["from_start"], a["from_start"] + a["stop"] - a["start"]
                values = (a["doc"], a["tag"], a["start"], a["stop"],
                          body[max(0, first - REACH):first] if a["begins"] else None,
                          body[last:last + REACH] if a["ends"] else None)
                for column, value in zip(out, values):
                    column.append(value)
        return arrow_rows(batches, SPAN_SCHEMA, rows_of, flush_at=20_000)

    # Rows that repeat a document answer alike; the spans are merged later.
    return inner.unionAll(docs.join(asked, ["doc", "tag"]).select("body", "asked")
                          .mapInArrow(look_up, SPAN_COLUMNS))


def agreeing(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) if differ.any() else n


def grown_runs(min_run: int):
    """Runs of copied bytes, grown to the ends of the match; runs under ``min_run`` bytes stay out."""
    def runs(text, starts, stops, before, after):
        starts, stops = np.array(starts, np.int64), np.array(stops, np.int64)
        first, last = starts.copy(), stops.copy()
        for i, (left, right) in enumerate(zip(before, after)):
            if left:
                first[i] -= agreeing(left[::-1], text[max(0, starts[i] - REACH):starts[i]][::-1])
            if right:
                last[i] += agreeing(right, text[stops[i]:stops[i] + REACH])
        first, last = merge_spans(first, last)
        # Characters of several bytes stay or go whole.
        for i, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
            while a < b and text[a] & 0xC0 == 0x80:
                a += 1
            while a < b < len(text) and text[b] & 0xC0 == 0x80:
                b -= 1
            first[i], last[i] = a, b
        long_enough = last - first >= min_run
        return first[long_enough], last[long_enough]
    return runs


def drop_repeated_chunks(docs: DataFrame, min_run: int = 160) -> DataFrame:
    """Remove later copies of repeated passages from every text.

    ``min_run``: copied runs shorter than this many bytes stay, so that stock phrases
    are left alone. A null or empty text keeps no bytes and loses none; rows that repeat
    doc_id and text are one document. An empty table gives an empty result.

    Returns doc, tag, body, kept (bytes), n_removed, n_spans, starts, stops.
    """
    docs = identified(docs)
    work = WorkTables(docs.sparkSession, "substring-dedup")
    spans = with_surroundings(docs, copied_chunks(docs, work))
    return cut_documents(docs, spans, grown_runs(min_run))


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed as later copies, and what is left."""
    return cut_digest(drop_repeated_chunks(read_table(spark, tables_dir, "documents")))
