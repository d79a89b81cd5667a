"""Web archives: legacy ARC files become WARC files.

An ARC file opens with a version block that names the fields of every record
line; the last field is the length of what follows.  Version 1 has five fields,
version 2 has ten.  The converter derives what WARC wants and ARC lacks:
record ids, ISO timestamps, record types and digests.  Of records with equal
payloads only one keeps it; the others become revisits of that one.

Archives are read as whole files, so keep each well under the memory of a task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import arrow_schema

#: Payloads from this size on are stored once.
LEAST_SHARED = 1000

RECORDS = (
    "record_id string, record_type string, url string, ip string, date string, content_type string, "
    "head binary, payload binary, payload_digest string"
)
STORED = (
    "record_id string, record_type string, refers_to string, url string, date string, head string, "
    "payload_bytes long, payload_digest string, intact boolean, payload binary"
)
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:\s*([0-9]+)")


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def iso_date(digits: str) -> str:
    """The timestamp of an ARC date; what a short date lacks is taken as its start, a bad one as the epoch."""
    try:
        return datetime.strptime(digits + "00000101000000"[len(digits) :], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Every record of an ARC file: its offset, its line's fields and its content.

    The first is the version block itself.  A file cut off in a record ends
    with what is left of it; a line that does not fit the version is an error.
    """
    data = _plain(content)
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    at = 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        # Only the URL may hold spaces, so fields count from the right.
        values = line.rsplit(" ", (5 if at == 0 else len(names)) - 1)
        if end < 0 or len(values) != (5 if at == 0 else len(names)) or not values[-1].isdecimal():
            raise ValueError(f"no ARC record line at byte {at}: {line[:80]!r}")
        fields = dict(zip(names if at else names[:5], values))
        body = data[end + 1 : end + 1 + int(values[-1])]
        yield at, fields, body
        if at == 0:
            lines = body.decode("utf-8", "replace").split("\n")
            if len(lines) > 1 and lines[1].strip():
                names = lines[1].strip().lower().split(" ")
        at = end + 1 + int(values[-1])


def _converted(path: str, content: bytes) -> Iterator[tuple]:
    for at, fields, body in arc_records(content):
        url = fields["url"]
        head, payload = b"", body
        if at == 0:
            kind, mime = "warcinfo", "application/warc-fields"
        elif body.startswith(b"HTTP/"):
            cut = body.find(b"\r\n\r\n") + 4
            kind, mime = "response", "application/http; msgtype=response"
            head, payload = (body[:cut], body[cut:]) if cut > 3 else (body, b"")
        else:
            kind, mime = "resource", fields["content-type"]
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}")
        digest = hashlib.sha1(payload).hexdigest()
        yield str(record_id), kind, url, fields["ip-address"], iso_date(fields["archive-date"]), mime, head, payload, digest


def _flat(files: DataFrame, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = list(parse(path.as_py(), content.as_py() or b""))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    return files.select("path", "content").mapInArrow(run, schema)


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files, ready for WARC.

    ``files`` has ``path`` and ``content``, as Spark's ``binaryFile`` reader
    gives them, plain or compressed.  An empty file has no records.
    """
    return _flat(files, _converted, RECORDS)


def write_warc(records: DataFrame, folder: str, newest: Column) -> None:
    """Write ``records`` as compressed WARC files to the new folder ``folder``.

    Of HTTP responses with equal payloads of ``LEAST_SHARED`` bytes or more,
    that with the largest ``newest`` stays a response and the others refer to
    it.  ``newest`` is any expression over the columns of ``records``.
    """
    shared = (F.col("record_type") == "response") & (F.length("payload") >= LEAST_SHARED)
    kept = (
        records.filter(shared)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max(F.struct(newest.alias("newest"), "record_id")).alias("_last"), F.count(F.lit(1)).alias("_uses"))
        .filter("_uses > 1")
        .select("_digest", F.col("_last.record_id").alias("_kept"))
    )
    joined = records.join(kept, shared & (F.col("payload_digest") == F.col("_digest")), "left")
    revisit = F.coalesce(F.col("_kept") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    digest = F.udf(lambda x: base64.b32encode(bytes.fromhex(x)).decode(), "string", useArrow=True)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))

    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest("payload_digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "_kept", F.lit(">"))),
            ),
        ).otherwise(""),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
        block.cast("string"),  # the bytes as they are
    )
    # Two line breaks end a record, which makes them the separator of a text file.
    joined.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _stored(_: str, content: bytes) -> Iterator[tuple]:
    data = _plain(content)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        kind = fields["WARC-Type"]
        head, payload = b"", block
        if kind in ("response", "revisit"):
            cut = block.find(b"\r\n\r\n") + 4
            head, payload = (block[:cut], block[cut:]) if cut > 3 else (block, b"")
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = len(payload)
        if kind == "revisit":  # its payload lies elsewhere; the HTTP head tells the length
            size = int(m[1]) if (m := _HTTP_LENGTH.search(head)) else None
        refers = fields.get("WARC-Refers-To")
        yield (
            fields["WARC-Record-ID"][10:-1],
            kind,
            refers and refers[10:-1],
            fields["WARC-Target-URI"],
            fields["WARC-Date"],
            head.decode("utf-8", "replace"),
            size,
            digest,
            kind == "revisit" or hashlib.sha1(payload).hexdigest() == digest,
            payload,
        )
        at = end + 4 + int(fields["Content-Length"]) + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``; ``intact`` tells whether a payload fits its digest."""
    return _flat(spark.read.format("binaryFile").load(folder), _stored, STORED)
