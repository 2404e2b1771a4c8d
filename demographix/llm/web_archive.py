"""Write web pages as WARC records and read the archives back.

A payload longer than ``CHUNK_BYTES`` is written as a chain of segments: a first
record and ``continuation`` records that name its id and their own number. Each
segment carries the digest of the payload up to its end, so the reader checks a
payload chunk by chunk, in bounded memory, and finds lost or altered segments;
the last one also states the length of all their blocks.
Pages with the same payload are stored once and revisited by the others.

Spark's text source writes and reads the files, so archives can lie in any store
that Spark reaches. The line that starts every record never occurs whole inside
one, as payloads are also cut within it; the reader splits the files there.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demographix.llm.staging import staging_folder

CHUNK_BYTES = 1 << 16
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
VERSION = b"WARC/1.1"
_END = "\r\n\r\n"
_READ = ("record string, segment long, segments long, page_id long, record_type string, refers_to long,"
         " payload_bytes long, digest string, block_bytes long, total_bytes long, chunk binary")
_READ_NAMES = [x.split()[0] for x in _READ.split(",")]


def chunks(payload: memoryview, size: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Cut a payload into pieces of at most ``size`` bytes, and within ``VERSION``."""
    cuts = [m.start() + 2 for m in re.finditer(re.escape(VERSION), payload)] + [len(payload)]
    start = 0
    for cut in cuts:
        while start < cut:
            yield payload[start:min(cut, start + size)]
            start = min(cut, start + size)
    if not len(payload):
        yield payload


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION.decode()] + [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + _END.encode() + block


def _page_records(page_id: int, url: str | None, payload: memoryview, refers_to: int | None, digest: str,
                  date: str) -> Iterator[bytes]:
    name = f"<urn:uuid:{uuid.uuid4()}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{_END}".encode()
    common = {"WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None, "Page-ID": page_id,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, "Refers-To-Page-ID": refers_to, **common,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, http)
        return
    so_far, pieces = hashlib.sha1(), list(chunks(payload))
    for k, piece in enumerate(pieces, 1):
        so_far.update(piece)
        segment = {"WARC-Segment-Number": k, "Segment-Count": len(pieces), "Digest-So-Far": so_far.hexdigest()}
        if k == 1:
            yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **common, **segment}, http + bytes(piece))
        else:
            if k == len(pieces):
                segment["WARC-Segment-Total-Length"] = len(http) + len(payload)
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                           "WARC-Segment-Origin-ID": name, **common, **segment}, bytes(piece))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    for batch in batches:
        records, held = [], 0
        for page_id, url, payload, refers_to, digest in zip(*batch.columns):
            body = memoryview(payload.as_buffer() or b"")
            for record in _page_records(page_id.as_py(), url.as_py(), body, refers_to.as_py(), digest.as_py(), date):
                records.append(record)
                held += len(record)
                if held > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])
                    records, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files under the new folder ``path``.

    A null html is an empty payload. Of pages with the same payload of at least
    ``REVISIT_BYTES`` bytes, that with the largest id holds it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low"))
    revisits = (large.join(holders.where("low < refers_to"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    (pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to", "digest")
     .mapInArrow(_write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(0):
            head, _, block = value.as_py().removeprefix(VERSION + b"\r\n").partition(_END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            block_bytes, total = int(fields["Content-Length"]), fields.get("WARC-Segment-Total-Length")
            block = block[:block_bytes]
            kind, segment = fields["WARC-Type"], int(fields.get("WARC-Segment-Number", 1))
            length = None
            if kind != "continuation":
                http, _, block = block.partition(_END.encode())
                length = int(http.rpartition(b" ")[2])
            count = int(fields.get("Segment-Count", 1))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and count == 1:
                # Whole in one record: checked here, so only its digest travels on.
                if hashlib.sha1(block).hexdigest() != digest or len(block) != length:
                    raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
                block = None
            refers_to = fields.get("Refers-To-Page-ID")
            rows.append((fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), segment, count,
                         int(fields["Page-ID"]), kind, refers_to and int(refers_to), length,
                         digest if count == 1 else fields["Digest-So-Far"], block_bytes, total and int(total),
                         block if count > 1 else None))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                 pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _READ_NAMES)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per payload; segments arrive in order and are checked one by one."""
    name, so_far, size, blocks, expected, first = None, hashlib.sha1(), 0, 0, 0, None
    for batch in batches:
        done = []
        for row in zip(*batch.columns):
            record, segment, count, page_id, kind, refers_to, length, digest, block_bytes, total = (
                x.as_py() for x in row[:10])
            if count > 1:
                if segment == 1:
                    name, so_far, size, blocks, expected, first = record, hashlib.sha1(), 0, 0, 1, length
                chunk = row[10].as_buffer()
                so_far.update(chunk)
                size += chunk.size
                blocks += block_bytes
                if record != name or segment != expected or so_far.hexdigest() != digest:
                    raise ValueError(f"segment {segment} of record {record} is missing or damaged")
                expected += 1
                if segment < count:
                    continue
                if size != first or blocks != total:
                    raise ValueError(f"record {record} has {size} bytes of payload and {blocks} in all,"
                                     f" instead of {first} and {total}")
                kind, length = "response", size
            done.append((page_id, length, digest, kind, refers_to))
        columns = list(zip(*done)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: size and digest of its payload, record type and, for a
    revisit, the page that holds the payload. Damaged records raise an error."""
    records = spark.read.option("lineSep", f"{_END}{VERSION.decode()}\r\n").text(path)
    parsed = records.select(F.col("value").cast("binary")).where("length(value) > 0").mapInArrow(_parse, _READ)
    return parsed.repartition("record").sortWithinPartitions("record", "segment").mapInArrow(
        _assemble, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = staging_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archive(spark, path)
