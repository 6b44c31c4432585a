"""Web archives in which a payload is stored once and later captures refer to it.

Pages are matched on the digest of their payload; only digests, addresses and sizes are
shuffled for that. The archive then holds a ``response`` record with the payload for
the first page and a ``revisit`` record, without it, for each other one. Archives are
written by Spark's text writer, so they can go to any store that Spark writes to: the
end of a record, two line breaks, is the separator of its lines.
"""

from __future__ import annotations

import gzip
import io
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import NULL_ID, WorkTables, original_id, read_table, row_tag

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# An archive holds about this many bytes before compression, and no more records than that.
BYTES_PER_FILE = 128 << 20
RECORDS_PER_FILE = 20_000

HEADER_COLUMNS = ("record_type string, record_id string, refers_to string, url string, page_id bigint, "
                  "payload_digest string, payload_bytes bigint, intact boolean")


def base32(digest: Column) -> Column:
    """A hex digest of 40 digits in upper-case base32, made from ten digits at a time."""
    letters = []
    for at in range(1, 41, 10):
        group = F.conv(F.substring(digest, at, 10), 16, 10).cast("long")
        letters += [F.substring(F.lit(BASE32), F.shiftright(group, bits).bitwiseAND(F.lit(31)).cast("int") + 1,
                                F.lit(1)) for bits in range(35, -1, -5)]
    return F.concat(*letters)


def record_uri(page: Column, digest: Column) -> Column:
    """A record id that follows from page and payload, so that a repeated task writes the same."""
    code = F.md5(F.concat_ws(" ", page.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.substring(code, 1, 8), F.lit("-"), F.substring(code, 9, 4),
                    F.lit("-8"), F.substring(code, 14, 3), F.lit("-8"), F.substring(code, 18, 3),
                    F.lit("-"), F.substring(code, 21, 12), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per page, keeping each payload of at least ``min_bytes`` once.

    The payload is the html in UTF-8. Of pages with equal payloads, the one with the
    smallest page_id holds it and the others revisit it; smaller payloads are always
    stored. A null html is an empty payload, a null url an empty address, a null page_id
    the smallest one. Line breaks in an address become spaces.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    captured = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NULL_ID)).alias("page"), row_tag(html).alias("tag"),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]+", " ").alias("url"), html.alias("html"))
    heads = WorkTables(pages.sparkSession, "warc").save(
        captured.select("page", "tag", "url", F.octet_length("html").alias("size"),
                        F.sha1(F.col("html").cast("binary")).alias("sha1"))
        .select("page", "tag", "url", "size", base32(F.col("sha1")).alias("digest")), "heads")
    firsts = heads.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page").alias("first"))
    roles = heads.join(firsts, "digest", "left").withColumn(
        "repeats", F.coalesce((F.col("size") >= min_bytes) & (F.col("page") != F.col("first")), F.lit(False)))
    revisits = roles.where("repeats")
    # Payloads travel by page, so that a common one doesn't fill a task.
    responses = captured.join(roles.where("not repeats").select("page", "tag", "size", "digest").distinct(),
                              ["page", "tag"])

    def record(kind: str, extra: list[Column], block: Column) -> Column:
        lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.lit(f"WARC-Date: {now}"),
                 F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page"), F.col("digest"))),
                 F.concat(F.lit("WARC-Target-URI: "), "url"),
                 F.concat(F.lit("Page-ID: "), F.col("page").cast("string")),
                 F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"), *extra,
                 F.lit("Content-Type: application/http; msgtype=response"),
                 F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
        return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)

    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("size").cast("string"), F.lit("\r\n\r\n"))
    refers = [F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("first"), F.col("digest")))]
    # Archives are filled by number of records. Sizes are averaged over bytes, not pages, as a few
    # large pages can hold most of them.
    typical = heads.agg(F.sum(F.col("size").cast("double") ** 2) / F.greatest(F.sum("size"), F.lit(1))).first()[0]
    per_file = min(RECORDS_PER_FILE, max(1, int(BYTES_PER_FILE / max(1.0, typical or 0))))
    (responses.select(record("response", [], F.concat(answer, "html")).alias("value"))
     .unionAll(revisits.select(record("revisit", refers, answer).alias("value")))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file)
     .option("compression", "gzip").text(path))


def parse_records(archive: BinaryIO):
    """The header fields, as a dict in lower case, and the block of each record, one at a time."""
    while archive.readline():  # the version line
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        yield fields, archive.read(int(fields["content-length"]))
        archive.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with revisits resolved to the page that holds their payload.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to (a page_id)
    and intact: whether a stored payload matches its digest.
    """
    def read(batches):
        import base64
        import hashlib

        names = [f.split()[0] for f in HEADER_COLUMNS.split(", ")]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        for batch in batches:
            for content in batch.column(0):
                columns = [[] for _ in names]
                for fields, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    size, intact = None, None
                    if fields["warc-type"] == "response":
                        head = block.index(b"\r\n\r\n") + 4
                        size = len(block) - head
                        intact = base64.b32encode(hashlib.sha1(memoryview(block)[head:]).digest()).decode() == digest
                    row = (fields["warc-type"], fields["warc-record-id"], fields.get("warc-refers-to"),
                           fields["warc-target-uri"], int(fields["page-id"]), digest, size, intact)
                    for column, value in zip(columns, row):
                        column.append(value)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    records = WorkTables(spark, "warc-headers").save(
        files.select("content").mapInArrow(read, HEADER_COLUMNS), "headers")
    stored = records.where("record_type = 'response'")
    originals = stored.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("page_id").alias("original"), F.min("payload_bytes").alias("original_bytes"))
    # Only revisits look for an original.
    resolved = records.where("record_type != 'response'").join(originals, "refers_to", "left").unionByName(
        stored.withColumns({"original": F.lit(None).cast("long"), "original_bytes": F.lit(None).cast("long")}))
    return resolved.select(
        original_id(F.col("page_id")).alias("page_id"), "url",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        original_id(F.col("original")).alias("refers_to"), "intact")


def run_warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and read the archives back."""
    path = f"{WorkTables(spark, 'warc').root}/archives"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
