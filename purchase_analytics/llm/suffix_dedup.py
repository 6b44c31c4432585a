"""Bytes inside strings of a given length that occur more than once in the corpus.

The text positions where such a string begins are those whose longest previous
factor, or longest later one, reaches that length. They follow from an order of the
suffixes by their first ``length`` bytes and then by document and position: a suffix
has an earlier match exactly if the previous smaller position in that order shares
its first ``length`` bytes, and a later match if the next one does.

To order suffixes in many tasks, each string of ``length`` bytes is sent to the task
of its anchor, the smallest 32-byte hash inside it. Equal strings have equal anchors.
Neighbouring strings mostly share an anchor and travel as one segment. Segments that
are repeated whole need no further look; only differing segments around one anchor
have their suffixes ordered. Where a great many segments share an anchor, Spark groups
their strings by name instead, so no anchor has to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import (WorkTables, arrow_rows, cut_digest, cut_documents,
                                           identified, join_spread, read_table)
from purchase_analytics.llm.substring_dedup import WINDOW, gear_hashes

SEGMENT_COLUMNS = "anchor bigint, segment bigint, doc bigint, tag bigint, start int, stop int"
SEGMENT_SCHEMA = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("doc", pa.int64()),
                            ("tag", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
SPAN_COLUMNS = "doc bigint, tag bigint, start int, stop int"
SPAN_SCHEMA = pa.schema([("doc", pa.int64()), ("tag", pa.int64()), ("start", pa.int32()),
                         ("stop", pa.int32())])

# Bytes of segments whose suffixes a task orders at once.
ORDERED_BYTES = 8_000_000
# Differing segments around one anchor beyond which their strings are grouped by name.
CROWD = 10_000


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window, from running minima of blocks as wide as the window."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(body: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor position, first start and last start of each run of strings."""
    hashes = gear_hashes(np.frombuffer(body, np.uint8))[WINDOW - 1:].astype(np.uint64)
    # Ties go to the rightmost position, wherever the string stands.
    marked = (hashes << np.uint64(32)) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
    least = sliding_min(marked, length - WINDOW + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    anchor = least[first]
    return ((anchor >> np.uint64(32)).astype(np.int64),
            len(hashes) - (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64), first, last)


def segment_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per segment: its anchor, a hash of its bytes around the anchor, and its place."""
    def cut(batches):
        def rows_of(out, doc, tag, body):
            anchors, places, first, last = segments(body, length)
            stops = (last + length).tolist()
            starts = first.tolist()
            out[0].extend(anchors.tolist())
            out[1].extend(np.array([xxhash.xxh3_64_intdigest(body[a:b], at) for a, b, at in
                                    zip(starts, stops, (places - first).tolist())],
                                   np.uint64).view(np.int64).tolist())
            out[2].extend([doc] * len(starts))
            out[3].extend([tag] * len(starts))
            out[4].extend(starts)
            out[5].extend(stops)
        return arrow_rows(batches, SEGMENT_SCHEMA, rows_of)

    return docs.where(F.length("body") >= length).mapInArrow(cut, SEGMENT_COLUMNS)


def prefix_names(data: np.ndarray, length: int) -> np.ndarray:
    """For each suffix a 64-bit name of its first ``length`` bytes, by prefix doubling.

    Names of strings of twice the size come from pairs of names, and the last step
    lets the two halves overlap. Suffixes that agree so far get equal names.
    """
    def joined(left, right):
        mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed += (right ^ (right >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return mixed ^ (mixed >> np.uint64(31))

    names = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < length:
        shift = min(size, length - size)
        names = joined(names[:-shift], names[shift:])
        size += shift
    return names


def start_names(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The name of each string of ``length`` bytes, the part it is in, and where it starts there."""
    sizes = np.array([len(p) for p in parts])
    offsets = np.cumsum(sizes) - sizes
    names = prefix_names(np.frombuffer(b"".join(parts), np.uint8), length)
    counts = sizes - length + 1
    part = np.repeat(np.arange(len(parts)), counts)
    inside = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    return names[offsets[part] + inside], part, inside


def matched_starts(parts: list[bytes], order: np.ndarray, length: int,
                   keep_first: bool) -> list[np.ndarray]:
    """For each part, the starts whose first ``length`` bytes also begin elsewhere.

    ``order`` ranks the parts by document and position. With ``keep_first``, only
    starts with an earlier match count, that is, those whose longest previous
    factor reaches ``length``.
    """
    names, part, inside = start_names(parts, length)
    by_place = np.argsort(order[part], kind="stable")
    suffixes = by_place[np.argsort(names[by_place], kind="stable")]
    same = names[suffixes[1:]] == names[suffixes[:-1]]
    hit = np.zeros(len(part), bool)
    hit[suffixes[1:][same]] = True
    if not keep_first:
        hit[suffixes[:-1][same]] = True
    return np.split(inside[hit], np.searchsorted(part[hit], np.arange(1, len(parts))))


def suffix_spans(bodies: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Order the suffixes of the segments around each anchor; the spans of matched ones."""
    def resolve(batches):
        def spans(rows):
            # A repeated row of the input brings its segments again.
            rows = list({row[2:5]: row for row in rows}.values())
            place = np.lexsort((np.array([r[4] for r in rows]), np.array([r[3] for r in rows]),
                                np.array([r[2] for r in rows])))
            rank = np.empty(len(rows), np.int64)
            rank[place] = np.arange(len(rows))
            out = [[], [], [], []]
            for row, starts in zip(rows, matched_starts([r[5] for r in rows], rank, length, keep_first)):
                if not len(starts):
                    continue
                edge = np.flatnonzero(np.diff(starts) > 1)
                first = starts[np.concatenate([[0], edge + 1])] + row[4]
                last = starts[np.append(edge, len(starts) - 1)] + row[4] + length
                out[0].extend([row[2]] * len(first))
                out[1].extend([row[3]] * len(first))
                out[2].extend(first.tolist())
                out[3].extend(last.tolist())
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(out, SPAN_SCHEMA)],
                                   schema=SPAN_SCHEMA)

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > ORDERED_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5])
        if rows:
            yield spans(rows)

    return (bodies.select("anchor", "segment", "doc", "tag", "start", "bytes")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(resolve, SPAN_COLUMNS))


def crowded_spans(bodies: DataFrame, length: int, keep_first: bool, work: WorkTables) -> DataFrame:
    """The spans of matched strings, grouped by name over all tasks."""
    schema = pa.schema([("anchor", pa.int64()), ("name", pa.int64()), ("doc", pa.int64()), ("tag", pa.int64()),
                        ("start", pa.int32())])

    def name(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                names, part, inside = start_names(rows.column(4).to_pylist(), length)
                anchor, doc, tag, start = (rows.column(i).to_numpy()[part] for i in range(4))
                yield pa.record_batch([pa.array(anchor), pa.array(names.view(np.int64)), pa.array(doc), pa.array(tag),
                                       pa.array((start + inside).astype(np.int32))], schema=schema)

    strings = work.save(bodies.select("anchor", "doc", "tag", "start", "bytes").mapInArrow(
        name, "anchor bigint, name bigint, doc bigint, tag bigint, start int"), "strings")
    key, place = ["anchor", "name"], F.xxhash64("doc", "tag", "start")
    first = [F.min(F.struct("doc", "tag", "start")).alias("first")] if keep_first else []
    matched = work.save(strings.groupBy(*key).agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.max(place).alias("other"), *first)
        .where("one != other").drop("one", "other"), "matched-strings")
    hits = join_spread(strings, matched, key, "n")
    if keep_first:
        hits = hits.where(F.struct("doc", "tag", "start") != F.col("first"))
    return hits.select("doc", "tag", "start", (F.col("start") + length).alias("stop"))


def segment_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of wanted segments, cut from their documents."""
    per_doc = wanted.groupBy("doc", "tag").agg(
        F.collect_list(F.struct("anchor", "segment", "start", "stop")).alias("parts"))
    text = docs.join(per_doc, ["doc", "tag"])
    return text.select("doc", "tag", "body", F.explode("parts").alias("part")).select(
        "part.anchor", "part.segment", "doc", "tag", "part.start",
        F.substring(F.col("body"), F.col("part.start") + 1,
                    F.col("part.stop") - F.col("part.start")).alias("bytes"))


def remove_repeated_strings(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also begins elsewhere.

    Strings are judged on the input, in UTF-8, inside one document at a time. With
    ``keep_first``, the occurrence with the smallest (doc_id, position) stays. A null or
    empty text keeps no bytes; rows that repeat doc_id and text are one document, so
    they don't make its strings repeated.

    Returns doc, tag, body, kept (bytes), n_removed, n_spans, starts, stops.
    """
    docs = identified(docs)
    work = WorkTables(docs.sparkSession, "suffix-dedup")
    found = segment_rows(docs, length)
    place = F.xxhash64("doc", "tag", "start")
    anchors = work.save(
        found.groupBy("anchor")
        .agg(F.min("segment").alias("low"), F.max("segment").alias("high"),
             F.min(place).alias("one"), F.max(place).alias("other"), F.count("*").alias("n"))
        .where("one != other").select("anchor", (F.col("low") != F.col("high")).alias("mixed"), "n"), "anchors")
    repeated = work.save(join_spread(found, anchors, ["anchor"], "n").drop("n"), "repeated")
    span = ["doc", "tag", "start", "stop"]

    # Around most repeated anchors all segments are equal, and so repeated whole.
    plain = repeated.where("not mixed") if not keep_first else repeated.limit(0)
    rest = repeated.where("mixed") if not keep_first else repeated
    classes = work.save(
        rest.groupBy("anchor", "segment").agg(
            F.min(F.struct(*span)).alias("first"), F.max("mixed").alias("mixed"),
            (F.min(place) != F.max(place)).alias("whole"), F.count("*").alias("n")), "classes")
    copies = join_spread(rest.select("anchor", "segment", *span),
                         classes.where("whole").select("anchor", "segment", "first", "n"), ["anchor", "segment"], "n")
    if keep_first:
        copies = copies.where(F.struct(*span) != F.col("first"))
    differing = classes.where("mixed").select("anchor", "segment", "first.*")
    crowds = work.save(differing.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWD), "crowds")
    if crowds.isEmpty():
        partial = suffix_spans(segment_bytes(docs, differing), length, keep_first)
    else:
        told = join_spread(differing, crowds, ["anchor"], "n", "left")
        partial = suffix_spans(segment_bytes(docs, told.where("n is null")), length, keep_first).unionAll(
            crowded_spans(segment_bytes(docs, told.where("n is not null")), length, keep_first, work))
    spans = plain.select(span).unionAll(copies.select(span)).unionAll(partial)
    return cut_documents(docs, spans)


def run_suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs inside repeated strings, and what is left."""
    return cut_digest(remove_repeated_strings(read_table(spark, tables_dir, "documents")))
