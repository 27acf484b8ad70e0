"""Legacy web archives (ARC) to WARC.

An ARC file begins with a version block.  It says how many fields each record's
header line has: five in version 1, ten in version 2.  The last field is always
the length of what follows, so payloads may hold anything, line breaks and
header look-alikes too.  From each record the converter makes a WARC record with
an identifier, an ISO time, a type and SHA-1 digests.  Of records with equal
payloads the one with the smallest key is a ``response``; the others become
``revisit`` records, which name it and leave the payload out.  What wasn't fetched
by HTTP, such as a name look-up, is a ``resource`` of its own type.

Only digests and keys are grouped, after adding up within each task, so one
payload may make up any share of the records.  Archives are read one at a time;
the writer starts a new one after ``records_per_file`` records.

Null and empty archives hold no records.  Repeated records are written each by itself.  A last record shorter than its
declared length is kept and marked as truncated.  A header line without a
length is an error that names the place, since nothing after it can be trusted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.session import stored

ARC_FIELDS = {b"1": 5, b"2": 10}
ARC_RECORD = "url string, ip string, archived string, content_type string, status string, truncated boolean, http_header binary, payload binary, payload_digest string"
WARC_RECORD = (
    "record_id string, record_type string, url string, archived string, archive_key long, refers_to long, "
    "payload_bytes long, payload_digest string, http_header binary, payload binary"
)
BATCH_BYTES = 8_000_000


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its empty line) and payload; no header if the block has none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(data: bytes) -> Iterator[tuple]:
    """All records of one ARC file but the version block."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at, fields = 0, 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        if not re.search(rb" \d+$", line):
            raise ValueError(f"no length in the archive header at byte {at}: {line[:80]!r}")
        length = int(line.rsplit(b" ", 1)[1])
        block = data[end + 1 : end + 1 + length]
        at = end + 1 + length
        if not fields:
            version = block.split(b" ", 1)[0]
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError(f"no known version block at the archive's start: {line[:80]!r}")
            fields = ARC_FIELDS[version]
            continue
        # Urls may hold spaces, the other fields don't.
        url, ip, archived, kind, *more = (x.decode("utf-8", "replace") for x in line.rsplit(b" ", fields - 1))
        header, payload = split_http(block)
        status = more[0] if fields == 10 else (header.split(b" ", 2) + [b"", b""])[1][:3].decode("ascii", "replace")
        yield url, ip, archived, kind, status, len(block) < length, header, payload, sha1(payload)


def warc_records(data: bytes) -> Iterator[tuple]:
    """All records of one WARC file that this module wrote."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(x.split(b": ", 1) for x in data[at:end].split(b"\r\n")[1:])
        text = {k.decode(): v.decode() for k, v in head.items()}
        length = int(text["Content-Length"])
        header, payload = split_http(data[end + 4 : end + 4 + length])
        at = end + 4 + length + 4
        digest, size = text["WARC-Payload-Digest"].removeprefix("sha1:"), int(text["Archive-Payload-Length"])
        if text["WARC-Type"] != "revisit" and (len(payload), sha1(payload)) != (size, digest):
            raise ValueError(f"{text['WARC-Record-ID']} doesn't match its digest")
        original = text.get("Archive-Refers-To-Key")
        yield (
            text["WARC-Record-ID"], text["WARC-Type"], text["WARC-Target-URI"], text["WARC-Date"], int(text["Archive-Key"]),
            int(original) if original else None, size, digest, header, payload,
        )


def parsed(archives: DataFrame, parse: Callable[[bytes], Iterator[tuple]], fields: str) -> DataFrame:
    """The records of archives, given as rows with their ``content``."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names=schema.names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse(content.as_py() or b""):
                    rows.append(record)
                    size += sum(len(x) for x in record if isinstance(x, bytes))
                    if size > BATCH_BYTES:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    return archives.select("content").mapInArrow(run, fields)


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files; ``archives`` is what Spark's ``binaryFile`` source returns for them."""
    return parsed(archives, arc_records, ARC_RECORD)


def record_id(key: int, url: str | None, archived: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {archived} {url}')}>"


def warc_record(key, url, ip, archived, kind, truncated, header, payload, digest, original, original_url, original_time) -> bytes:
    """One WARC record without the two line breaks that end it."""
    revisit = original is not None
    record_type = "revisit" if revisit else "response" if header else "resource"
    content_type = "application/http; msgtype=response" if header else kind or "application/octet-stream"
    block = header if revisit else header + payload
    t = (archived or "").ljust(14, "0")
    lines = [
        "WARC/1.0", f"WARC-Type: {record_type}", f"WARC-Record-ID: {record_id(key, url, archived)}",
        f"WARC-Date: {t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:14]}Z", f"WARC-Target-URI: {url}", f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1(block)}", f"Archive-Key: {key}", f"Archive-Payload-Length: {len(payload)}",
    ]
    if truncated:
        lines.append("WARC-Truncated: unspecified")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(original, original_url, original_time)}", f"Archive-Refers-To-Key: {original}",
        ]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def write_warc(records: DataFrame, path: str, key: str = "key", least_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write ARC records, with a unique integer ``key`` each, as gzipped WARC files.

    Equal payloads of at least ``least_bytes`` bytes are stored once.
    """
    slim = records.select(F.col(key).alias("key"), "url", "archived", F.octet_length("payload").alias("size"), "payload_digest")
    slim = stored(slim.where(F.col("size") >= least_bytes), "payload-digests")
    first = slim.groupBy("payload_digest").agg(F.min(F.struct("key", "url", "archived")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = slim.join(first, "payload_digest").where("key <> first.key").select(F.col("key").alias("again"), "first").distinct()
    rows = records.join(again, records[key] == again["again"], "left").select(
        records[key].alias("key"), "url", "ip", "archived", "content_type", "truncated", "http_header", "payload", "payload_digest", "first.key", "first.url", "first.archived"
    ).toDF("key", "url", "ip", "archived", "kind", "truncated", "header", "payload", "digest", "original", "original_url", "original_time")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(*(x.as_py() for x in r)) for r in zip(*batch.columns)], pa.binary())], names=["value"])

    # The text writer puts each value's bytes down as they are, and its line end closes the record.
    (
        rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``, responses checked against their digests."""
    return parsed(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path), warc_records, WARC_RECORD)
