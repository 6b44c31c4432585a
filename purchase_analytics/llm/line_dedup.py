"""Lines that many documents share, dropped from all but one of them.

Line hashes are range-partitioned together with the document id, so that even a line
found everywhere is dealt over many tasks, and sorted by hash, document and position.
Each task streams its partition once and decides every line whose rows it holds
completely. The rest, at most one line at each partition's edge and very frequent
ones, is settled by a small table of their totals. The result is one compressed
bitmap of kept lines per document; texts are not shuffled to find it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from purchase_analytics.llm.common import (WHITE_SPACE, WorkTables, arrow_rows, identified,
                                           original_id, read_table)

# Rows of one line that a task holds back before it passes them on undecided.
HELD_ROWS = 50_000

LINE_COLUMNS = "hash bigint, hash2 bigint, doc bigint, tag bigint, line int, n_lines int"
LINE_SCHEMA = pa.schema([("hash", pa.int64()), ("hash2", pa.int64()), ("doc", pa.int64()),
                         ("tag", pa.int64()), ("line", pa.int32()), ("n_lines", pa.int32())])
DROP, UNDECIDED, TOTAL = 0, 1, 2


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, with A-Z lower-cased."""
    return line.strip(WHITE_SPACE).lower()


def long_enough(key: bytes, min_chars: int) -> bool:
    """Whether a key has ``min_chars`` code points; decoding only where bytes don't tell."""
    return len(key) >= 4 * min_chars or (
        len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars)


def line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hash and place of each line that is long enough."""
    def split(batches):
        def rows_of(out, doc, tag, body):
            lines = body.split(b"\n")
            keys = [(i, k) for i, k in enumerate(map(line_key, lines)) if long_enough(k, min_chars)]
            words = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for _, k in keys), np.int64)
            out[0].extend(words[0::2].tolist())
            out[1].extend(words[1::2].tolist())
            out[2].extend([doc] * len(keys))
            out[3].extend([tag] * len(keys))
            out[4].extend(i for i, _ in keys)
            out[5].extend([len(lines)] * len(keys))
        return arrow_rows(batches, LINE_SCHEMA, rows_of)

    return docs.where(F.length("body") > 0).mapInArrow(split, LINE_COLUMNS)


def stream_lines(batches, min_docs: int):
    """Decide the lines of one sorted partition; the largest doc comes first in each run.

    Yields rows to drop, rows of lines that this partition can't decide, and for
    those lines the number of documents and the largest document seen here.
    """
    schema = pa.schema([("kind", pa.int32()), *LINE_SCHEMA])

    def rows(kind, values):
        return pa.record_batch(
            [pa.array(np.full(values.shape[1], kind), pa.int32()),
             *(pa.array(v).cast(f.type) for v, f in zip(values, LINE_SCHEMA))], schema=schema)

    def total(key, docs, largest):
        return rows(TOTAL, np.array([[key[0]], [key[1]], [largest], [0], [0], [docs]], np.int64))

    def docs_in(values, before=None):
        changes = int((values[2, 1:] != values[2, :-1]).sum())
        return changes + (before is None or before != values[2, 0])

    held = np.empty((len(LINE_SCHEMA), 0), np.int64)
    at_edge = True  # the first run may have begun in the partition before
    passed = None  # of a run that is being passed on: key, documents, largest, last document
    for batch in batches:
        fresh = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)
        held = np.concatenate([held, fresh], axis=1)
        if not held.shape[1]:
            continue
        new = np.concatenate([[True], (held[0, 1:] != held[0, :-1]) | (held[1, 1:] != held[1, :-1])])
        begins = np.flatnonzero(new)
        if passed and (held[0, 0], held[1, 0]) == passed[0]:
            stop = begins[1] if len(begins) > 1 else held.shape[1]
            part = held[:, :stop]
            yield rows(UNDECIDED, part)
            passed = (passed[0], passed[1] + docs_in(part, passed[3]), passed[2], part[2, -1])
            held, begins = held[:, stop:], begins[1:] - stop
        if passed and held.shape[1]:
            yield total(*passed[:3])
            passed = None
        if not held.shape[1]:
            continue
        if at_edge and len(begins) > 1:
            part = held[:, :begins[1]]
            yield rows(UNDECIDED, part)
            yield total((part[0, 0], part[1, 0]), docs_in(part), part[2, 0])
            held, begins = held[:, begins[1]:], begins[1:] - begins[1]
            at_edge = False
        whole, last = held[:, :begins[-1]], held[:, begins[-1]:]
        if whole.shape[1]:
            starts = begins[:-1]
            run = np.repeat(np.arange(len(starts)), np.diff(begins))
            new_doc = np.concatenate([[True], whole[2, 1:] != whole[2, :-1]])
            new_doc[starts] = True
            docs = np.bincount(run, new_doc, len(starts))
            drop = (docs[run] >= min_docs) & (whole[2] != whole[2, starts][run])
            if drop.any():
                yield rows(DROP, whole[:, drop])
        held = last
        if held.shape[1] > HELD_ROWS:
            yield rows(UNDECIDED, held)
            passed = ((held[0, 0], held[1, 0]), docs_in(held), held[2, 0], held[2, -1])
            held, at_edge = held[:, :0], False
    if held.shape[1]:
        yield rows(UNDECIDED, held)
        yield total((held[0, 0], held[1, 0]), docs_in(held), held[2, 0])
    if passed:
        yield total(*passed[:3])


@F.pandas_udf(BinaryType())
def pack_bitmap(dropped, n_lines):
    """A zlib-compressed bitmap with a set bit for each line that stays."""
    import pandas as pd

    def pack(lines, n):
        keep = np.ones(n, bool)
        keep[np.asarray(lines)] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)
    return pd.Series([pack(lines, n) for lines, n in zip(dropped, n_lines)], dtype=object)


@F.pandas_udf(BinaryType())
def apply_bitmap(body, bitmap):
    """The lines whose bit is set, joined again."""
    import pandas as pd

    def kept(text, bits):
        if bits is None:
            return None
        lines = text.split(b"\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines))
        return b"\n".join(line for line, k in zip(lines, keep.tolist()) if k)
    return pd.Series([kept(t, b) for t, b in zip(body, bitmap)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines: doc, tag, n_dropped and the bitmap of kept lines.

    A line's key is the line stripped of white space with A-Z lower-cased. Keys of at
    least ``min_chars`` code points found under at least ``min_docs`` doc_ids go from
    all documents but the one with the largest doc_id. A null doc_id counts as the
    smallest; rows under one doc_id count as one document.
    """
    spark = docs.sparkSession
    place = [F.col("hash"), F.col("hash2"), F.col("doc").desc()]
    # The number is only an upper bound; it is wide enough to deal out a frequent line.
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 12)
    ranged = (line_rows(identified(docs), min_chars)
              .repartitionByRange(partitions, *place)
              .sortWithinPartitions(*place, "tag", "line"))
    work = WorkTables(spark, "line-dedup")
    seen = work.save(ranged.mapInArrow(lambda b: stream_lines(b, min_docs),
                                       "kind int, " + LINE_COLUMNS), "lines")
    # At most a few lines per partition, and those with over HELD_ROWS rows.
    totals = (seen.where(F.col("kind") == TOTAL).groupBy("hash", "hash2")
              .agg(F.sum("n_lines").alias("docs"), F.max("doc").alias("largest"))
              .where(F.col("docs") >= min_docs))
    settled = (seen.where(F.col("kind") == UNDECIDED).join(totals, ["hash", "hash2"])
               .where("doc != largest"))
    columns = ["doc", "tag", "line", "n_lines"]
    dropped = seen.where(F.col("kind") == DROP).select(columns).unionAll(settled.select(columns))
    return (dropped.groupBy("doc", "tag")
            .agg(F.collect_set("line").alias("lines"), F.first("n_lines").alias("n_lines"))
            .select("doc", "tag", F.size("lines").cast("long").alias("n_dropped"),
                    pack_bitmap("lines", "n_lines").alias("bitmap")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents without lines that others share, as ``keep_bitmaps`` tells.

    Returns doc, tag, body, kept (bytes), n_lines before dropping and n_dropped. A null
    or empty text is one empty line.
    """
    rows = identified(docs).join(keep_bitmaps(docs, min_chars, min_docs), ["doc", "tag"], "left")
    hit = F.when(F.col("bitmap").isNotNull(), F.col("body"))
    breaks = F.length("body") - F.length(F.replace(F.col("body").cast("string"), F.lit("\n"), F.lit(""))
                                         .cast("binary"))
    return rows.select(
        "doc", "tag", "body", F.coalesce(apply_bitmap(hit, F.col("bitmap")), "body", F.lit(b"")).alias("kept"),
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of the rest."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents")).select(
        original_id(F.col("doc")).alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.col("kept"), 256).alias("kept_sha256"))
