"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file starts with a version block that names the fields of every later
header line; each header line ends with the length of the record.  The converter
follows that block, so both header versions are read, and makes up what WARC
asks for and ARC lacks: record identifiers, ISO timestamps, record types and
payload digests.  Payloads seen before become ``revisit`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Payload bytes passed on at once, and records in one written archive at most.
BATCH_BYTES = 16 << 20
RECORDS_PER_FILE = 50_000

_ARC_FIELDS = {"URL": "url", "IP-address": "ip", "Archive-date": "captured", "Content-type": "content_type"}
_ARC_VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]


def opened(content: bytes) -> BinaryIO:
    """The archive as a stream, whether stored plain or as gzip with any number of members."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def _taken(archive: BinaryIO, length: int) -> bytes:
    """The next ``length`` bytes; fewer where the archive ends or its compression breaks off."""
    parts = []
    while length > 0:
        try:
            part = archive.read1(min(length, BATCH_BYTES))
        except (EOFError, OSError, zlib.error):
            break
        if not part:
            break
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def _lines(archive: BinaryIO) -> Iterator[bytes]:
    """Lines from where the archive stands at each step; ends like :func:`_taken`."""
    while True:
        try:
            line = archive.readline()
        except (EOFError, OSError, zlib.error):
            return
        if not line:
            return
        yield line


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their empty line, and payload; a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _arc_header(line: str, names: list[str]) -> dict[str, str] | None:
    """The fields of an ARC header line, or None if the line is none.  Only a URL can hold blanks."""
    values = line.rsplit(" ", len(names) - 1)
    if line.startswith("filedesc://"):  # its fields may be those of the version that it announces
        values = [*line.split(" ")[:4], line.rsplit(" ", 1)[-1]]
        names = _ARC_VERSION_1
    fields = dict(zip(names, values, strict=False))
    numbers = fields.get("Archive-length", ""), fields.get("Archive-date", "")
    return fields if all(re.fullmatch("[0-9]+", x) for x in numbers) else None


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, in order: version blocks (``version``), captures and damaged stretches.

    Lines where a header line is due but none stands are passed over up to the
    next header line and reported as one record with a ``problem``.  A record
    shorter than declared is the last and marked ``truncated``.  Without a
    version block the fields of version 1 are assumed.
    """
    archive, names, at, lost = opened(content), _ARC_VERSION_1, 0, []
    damage = lambda: {"position": at - sum(map(len, lost)), "block": b"".join(lost), "problem": "no header line"}
    for raw in _lines(archive):
        line = raw.rstrip(b"\r\n").decode("utf-8", "replace")
        fields = _arc_header(line, names)
        if fields is None:
            if lost or line.strip():
                lost.append(raw)
            at += len(raw)
            continue
        if lost:
            yield damage()
            lost = []
        length = int(fields["Archive-length"])
        block = _taken(archive, length)
        version = line.startswith("filedesc://")
        if version:  # "<version> <reserved> <origin>", then the field names of the lines that follow
            announced = block.decode("utf-8", "replace").splitlines()[1:2]
            names = announced[0].split() if announced and "Archive-length" in announced[0] else names
        yield {ours: fields.get(theirs) for theirs, ours in _ARC_FIELDS.items()} | {
            "position": at, "block": block, "truncated": len(block) < length, "version": version}
        at += len(raw) + len(block)
    if lost:
        yield damage()


def read_arc(files: DataFrame, key: str) -> DataFrame:
    """One row per record of the ARC files in ``files (path, content, <key>)``.

    ``key`` is a bigint that orders captures with equal payloads.  A null
    content holds no records.  Version blocks have no ``payload_digest``; rows
    with a ``problem`` hold bytes that belong to no record.
    """
    schema = pa.schema([("key", pa.int64()), ("path", pa.string()), ("position", pa.int64()), ("url", pa.string()),
                        ("ip", pa.string()), ("captured", pa.string()), ("content_type", pa.string()), ("http", pa.binary()),
                        ("payload", pa.binary()), ("payload_digest", pa.string()), ("truncated", pa.bool_()), ("problem", pa.string())])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for owner, path, content in zip(*batch.columns, strict=True):
                for record in arc_records(content.as_py() or b""):
                    block, capture = record.pop("block"), not (record.pop("version", False) or "problem" in record)
                    http, payload = split_http(block) if capture else (b"", block)
                    rows.append(record | {"key": owner.as_py(), "path": path.as_py(), "http": http, "payload": payload,
                                          "payload_digest": sha1_base32(payload) if capture else None})
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select(F.col(key).cast("long").alias("key"), "path", "content").mapInArrow(
        run, "key bigint, path string, position bigint, url string, ip string, captured string, content_type string, "
             "http binary, payload binary, payload_digest string, truncated boolean, problem string")


def _record_id(path: Column, position: Column) -> Column:
    """A UUID URN that depends on where the capture lay, so a repeated task writes the same one."""
    digest = F.md5(F.concat_ws("#", path, position))
    cut = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-3"), cut[2], F.lit("-8"), cut[3], F.lit("-"),
                    cut[4], F.lit(">"))


def _iso_date(captured: Column) -> Column:
    """``YYYYMMDDhhmmss``, or the first part of it, as an ISO time; 1970 where there is none."""
    full = F.concat(captured, F.substring(F.lit("19700101000000"), F.length(captured) + 1, F.lit(14)))
    parts = F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(parts.endswith("Z"), parts).otherwise(F.lit("1970-01-01T00:00:00Z"))


def as_warc(captures: DataFrame) -> DataFrame:
    """``(record)``: the WARC record of each capture, without the line ends that close it.

    Of captures with equal payloads, that with the smallest key (then place) is a
    ``response``; the others are ``revisit`` records that keep its HTTP headers
    and refer to it.  Captures without HTTP headers are treated alike.  Version
    blocks become ``warcinfo`` records; rows with a problem are left out.
    """
    captures = captures.where("problem IS NULL")
    place, info = F.struct("key", "path", "position"), F.col("payload_digest").isNull()
    firsts = (captures.where("key IS NOT NULL AND payload_digest IS NOT NULL").groupBy(F.col("payload_digest").alias("digest"))
              .agg(F.min(F.struct("key", "path", "position", "url", "captured")).alias("first"), F.count("*").alias("copies")))
    # Version blocks have no digest; their paths spread them over the tasks of the join.
    known = captures.join(firsts.where("copies > 1").drop("copies"), F.coalesce("payload_digest", "path") == F.col("digest"), "left")
    first = F.struct("first.key", "first.path", "first.position")
    revisit = F.col("first").isNotNull() & (place != first)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    when = lambda value: F.when(revisit, value)
    url = lambda column: F.when(F.col(column) != "-", F.col(column))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    kind = F.when(F.octet_length("http") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(info, F.lit("warcinfo")).when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("path"), F.col("position"))),
        line("WARC-Date", _iso_date(F.col("captured"))), line("WARC-Target-URI", F.when(~info, url("url"))),
        line("WARC-IP-Address", F.when(~info, F.col("ip"))), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Truncated", F.when(F.col("truncated"), F.lit("length"))),
        line("WARC-Profile", when(F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("WARC-Refers-To", when(_record_id(F.col("first.path"), F.col("first.position")))),
        line("WARC-Refers-To-Target-URI", when(url("first.url"))),
        line("WARC-Refers-To-Date", when(_iso_date(F.col("first.captured")))),
        line("X-Capture-Key", F.when(~info, F.col("key"))), line("X-Refers-To-Key", when(F.col("first.key"))),
        line("X-Payload-Length", F.when(~info, F.octet_length("payload"))),
        line("Content-Type", kind), line("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    return known.select(F.concat(head.cast("binary"), block).alias("record"))


def _as_member(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is 0.

    That byte is the highest of the record's length; where it isn't 0 (from
    16 MB on), an empty member follows.
    """
    for batch in batches:
        members = []
        for record in batch.column("record"):
            member = gzip.compress(record.as_py() + b"\r\n\r\n", 6, mtime=0)
            members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``as_warc`` records as archives into a new folder, one or more per task, each record a gzip member of its own."""
    (records.mapInArrow(_as_member, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.mode("errorifexists").options(lineSep="\0", maxRecordsPerFile=RECORDS_PER_FILE).text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of the records of one WARC file, cut by their declared lengths.

    What stands between records is passed over, and so are records without a
    valid length.
    """
    archive = opened(content)
    for line in _lines(archive):
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        for field in _lines(archive):
            if not field.strip():
                break
            name, _, value = field.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        if re.fullmatch("[0-9]+", headers.get("content-length", "")):
            yield headers, _taken(archive, int(headers["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: key, URL, date, type, payload length and digest, and the key it refers to.

    The length and digest of a response are taken from its payload as read, those
    of other records from their headers (null where these lack them).
    """
    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def run(batches):
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for head, block in warc_records(content.as_py()):
                    row = {"key": number(head.get("x-capture-key")), "url": head.get("warc-target-uri"), "date": head.get("warc-date"),
                           "record_type": head.get("warc-type"), "refers_to": number(head.get("x-refers-to-key"))}
                    if row["record_type"] == "response":
                        payload = split_http(block)[1]
                        row |= {"payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}
                    else:
                        row |= {"payload_bytes": number(head.get("x-payload-length")),
                                "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None}
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        run, "key bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint")
