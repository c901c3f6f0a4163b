"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC file opens with a version block that names the fields of its record
headers; version 1 has five, version 2 ten. Every header ends in the declared
length of the record. WARC adds what ARC lacks: record ids, ISO dates, record
types and payload digests. Records whose payload was already stored become
revisits, which keep the headers and refer to the stored response.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import checkpointed

#: Up to so many stored records with copies are sent to every executor, about 50 MB; more are joined by shuffle.
BROADCAST_STORED = 200_000
#: Header fields by version, as the version block lists them.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
    ("http_head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("truncated", pa.bool_())])
_RECORD_SQL = ("record_id string, url string, ip string, date string, mime string, http_head binary, payload binary, "
               "payload_digest string, truncated boolean")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """(head with its blank line, payload); a body that is no HTTP response has an empty head."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, gap, payload = body.partition(b"\r\n\r\n")
    return head + gap, payload


def iso_date(digits: str) -> str:
    """2001-02-03T04:05:06Z from 20010203040506; missing parts are the earliest possible."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Yield the records of one ARC file.

    Lines that are no header (blank lines between records, or remains of a
    damaged record) are passed over. A record that the file's end cuts off is
    yielded with what is there, marked truncated. The id follows from the
    file's name and the record's offset, so a repeated conversion gives it again.
    """
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(content):
        start, end = at, content.find(b"\n", at)
        end = len(content) if end < 0 else end
        at = end + 1
        parts = content[start:end].rstrip(b"\r").rsplit(b" ", len(fields) - 1)
        if parts[0].startswith(b"filedesc:"):
            parts = content[start:end].split()
            block = content[at:at + int(parts[-1])]
            fields, at = ARC_FIELDS.get(block[:1], fields), at + int(parts[-1])
            continue
        if len(parts) != len(fields) or not parts[-1].isdigit():
            continue
        header = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        length = int(header["length"])
        head, payload = split_http(content[at:at + length])
        yield {"record_id": f"urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{start}')}", "url": header["url"],
               "ip": header["ip"], "date": iso_date(header["date"]), "mime": header["mime"], "http_head": head,
               "payload": payload, "payload_digest": payload_digest(payload), "truncated": at + length > len(content)}
        at += length


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content), the columns of Spark's ``binaryFile`` source.

    Columns: record_id, url, ip, date, mime, http_head, payload, payload_digest,
    truncated. A null or empty file has no records.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                yield from _bounded(arc_records(path.as_py() or "", content.as_py() or b""))

    return archives.select("path", "content").mapInArrow(parse, _RECORD_SQL)


def _bounded(records: Iterator[dict], most: int = 500) -> Iterator[pa.RecordBatch]:
    rows = []
    for record in records:
        rows.append(record)
        if len(rows) == most:
            yield pa.RecordBatch.from_pylist(rows, _RECORD)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD)


def link_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Add refers_to (url, date, record_id) to records whose payload another record stores; null for the rest.

    Of equal payloads with ``min_bytes`` or more the record with the largest
    ``order`` stores it, ties going to the larger record id. Payload texts are
    compared by digest; only small columns are gathered to choose the record,
    and payloads stay where they are unless very many of them have copies.
    """
    columns = records.columns
    chosen = records.select("payload_digest", F.struct(order.alias("order"), "record_id", "url", "date").alias("place"))
    stored = checkpointed(chosen.groupBy("payload_digest").agg(F.max("place").alias("stored"), F.count("*").alias("n")).filter(
        "n > 1").select(F.col("payload_digest").alias("shared"), "stored"))
    known = F.broadcast(stored) if stored.count() <= BROADCAST_STORED else stored
    refers = F.when((F.octet_length("payload") >= min_bytes) & (F.col("record_id") != F.col("stored.record_id")),
                    F.struct("stored.url", "stored.date", "stored.record_id"))
    return records.join(known, F.col("payload_digest") == F.col("shared"), "left").select(*columns, refers.alias("refers_to"))


def write_warc(records: DataFrame, path: str, records_per_file: int = 4000) -> None:
    """Write `link_revisits` records as uncompressed WARC 1.1 files in the folder ``path``."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    bracket = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    again, http = F.col("refers_to").isNotNull(), F.octet_length("http_head") > 0
    body = F.concat("http_head", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(again, "revisit").when(http, "response").otherwise("resource")
    mime = F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", bracket(F.col("record_id"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Truncated", F.when(F.col("truncated"), "length")),
        line("WARC-Profile", F.when(again, PROFILE)), line("WARC-Refers-To", bracket(F.col("refers_to.record_id"))),
        line("WARC-Refers-To-Target-URI", F.col("refers_to.url")), line("WARC-Refers-To-Date", F.col("refers_to.date")),
        line("Content-Type", mime), line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body)
    records.select(record.cast("string").alias("value")).write.option("lineSep", GAP).option(
        "maxRecordsPerFile", records_per_file).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields by lower-case name, block) of one WARC file, following the declared lengths."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(header["content-length"])
        yield header, content[start:at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files of a folder: record_id, record_type, url, date, http_head, payload, payload_digest, refers_to.

    A revisit has no payload of its own; refers_to is the id of the record that stores it.
    """
    names = ["record_id", "record_type", "url", "date", "http_head", "payload", "payload_digest", "refers_to"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary() if n in ("http_head", "payload") else pa.string() for n in names]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for header, block in warc_records(content.as_py()):
                    head, payload = split_http(block)
                    refers = header.get("warc-refers-to")
                    rows.append((header["warc-record-id"].strip("<>"), header["warc-type"], header.get("warc-target-uri"),
                                 header["warc-date"], head, None if refers else payload,
                                 header["warc-payload-digest"].removeprefix("sha1:"), refers and refers.strip("<>")))
                for at in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows[at:at + 500]), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} {'binary' if n in ('http_head', 'payload') else 'string'}" for n in names))
