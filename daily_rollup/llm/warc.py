"""Writes web pages as WARC archives and reads archives back, damaged ones too.

Writing: a page is one record. Of pages with equal content of at least
``LEAST_REVISIT`` bytes, the one with the smallest id is stored as a response;
the others become revisit records that refer to it and hold no content. Record
texts are made by Spark expressions and written as plain files, so archives go
wherever Spark can write.

Reading: a record must have a version line, headers with its length, all its
bytes, the closing blank lines and a block that matches its digest. Where one
of these fails, the reader searches for the next version line or gzip member
that starts a sound record, goes on from there, and reports the bytes in between
as a gap. A gzip member is unpacked
as far as it goes, and its sound records are returned whatever else it holds.

Rows: a null page is an empty one; a null url or id is left out of the record;
pages that share the smallest id of their group are all responses; an empty
table gives an archive without records; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm.storage import stored
from daily_rollup.sources.tables import read_table
from daily_rollup.workspace import fresh_dir

LOG = logging.getLogger(__name__)

VERSION = b"WARC/1.1"
GZIP = b"\x1f\x8b\x08"
#: Where a record or a gzip member may start.
_START = re.compile(re.escape(VERSION[:5]) + b"|" + re.escape(GZIP))
LEAST_REVISIT = 100
#: Compressed bytes that are unpacked at once.
PIECE = 1 << 16
#: Records in a file; a file is read by one task.
FILE_RECORDS = 5000
#: Archives whose gaps are logged.
LOGGED_FILES = 20
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "file string, offset long, length long, problem string, type string, record_id string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_COLUMNS = {
    "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "problem": pa.string(), "type": pa.string(), "record_id": pa.string(),
    "uri": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
}


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero, which the text writer puts between rows.

    That byte is the highest of the member's size, so a record of 16 MB or more gets an empty member after it."""
    for batch in batches:
        members = []
        for value in batch.column("value"):
            member = zlib.compress(value.as_py().encode() + END.encode(), wbits=31)
            member += b"" if member.endswith(b"\0") else zlib.compress(b"", wbits=31)
            members.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])


def write_archive(pages: DataFrame, folder: str, compressed: bool = False) -> None:
    """Writes ``page_id, url, html`` as WARC files in a new folder; ``compressed``: each record as a gzip member of its own."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    firsts = pages.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.filter("n > 1").select("digest", "first")
    pages = pages.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    records = pages.withColumn("block", block).select(
        F.concat_ws(
            "",
            F.lit(VERSION.decode() + "\r\n"),
            F.when(revisit, F.lit(f"WARC-Type: revisit\r\nWARC-Profile: {REVISIT_PROFILE}\r\n")).otherwise(F.lit("WARC-Type: response\r\n")),
            _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
            F.when(revisit, _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
            _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            _header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            _header("Content-Length", F.octet_length("block")),
            F.lit("\r\n"),
            F.col("block"),
        ).alias("value")
    )
    # The text writer closes each record with the blank lines that the format asks for, or each member with its last byte.
    if compressed:
        records = records.mapInArrow(_members, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\0" if compressed else END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "none").text(folder)


class Record(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


class Damaged(Exception):
    """Why no sound record starts at a place."""


def parse_record(data: bytes, start: int) -> Record:
    """The record at ``start``; Damaged if it isn't whole."""
    if not re.compile(rb"WARC/\d+\.\d+\r?\n").match(data, start):
        raise Damaged("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise Damaged("headers without an end")
    headers = {}
    for line in data[start:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("malformed header")
        headers[name.strip().decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise Damaged("no length")
    block_start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("length doesn't lead to the record's end")
    block = data[block_start:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind.lower() in ("sha1", "sha256"):
        made = hashlib.new(kind.lower(), block)
        if digest.lower() != made.hexdigest() and digest.upper().rstrip("=") != base64.b32encode(made.digest()).decode().rstrip("="):
            raise Damaged("block doesn't match its digest")
    return Record(end + 4, headers, block)


def unpack_member(data: bytes, start: int) -> tuple[int, bytes, str]:
    """Where the gzip member at ``start`` ends or breaks, what it holds up to there, and what is wrong with it, if anything."""
    unpack, plain, at, step = zlib.decompressobj(wbits=31), [], start, PIECE
    while at < len(data) and not unpack.eof:
        before = unpack.copy()
        try:
            plain.append(unpack.decompress(data[at : at + step]))
        except zlib.error as error:
            if step == 1:
                return at, b"".join(plain), f"gzip member: {error}"
            unpack, step = before, 1  # once more, up to the very byte
            continue
        at = min(at + step, len(data))
    return at - len(unpack.unused_data), b"".join(plain), "" if unpack.eof else "gzip member without an end"


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """Offset, length and either the record or, for a gap, what was wrong at its start.

    Plain records and gzip members are looked for alike at every place, so neither damage
    at a file's start nor packed contents decide how the rest is read. Records and gaps
    inside a member have the member's place; the gap of a broken one reaches to the next start."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        if data.startswith(GZIP, at):
            end, plain, broken = unpack_member(data, at)
            found = [f for _, _, f in _salvage_records(plain)]
        else:
            try:
                record = parse_record(data, at)
                end, found, broken = record.end, [record], ""
            except Damaged as error:
                end, found, broken = at, [], str(error)
        sound = any(isinstance(f, Record) for f in found)
        if gap is not None and sound:
            yield gap, at - gap, problem
            gap = None
        if gap is None:
            for f in found:
                if isinstance(f, Record) or not broken:
                    yield at, end - at, f
            if not broken:
                at = end
                continue
            gap, problem = at, broken
        start = _START.search(data, at + 1)
        at = start.start() if start else len(data)
    if gap is not None:
        yield gap, len(data) - gap, problem


def _salvage_records(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            record = parse_record(data, at)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            found = data.find(VERSION[:5], at + 1)
            at = found if found >= 0 else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, problem
            gap = None
        yield at, record.end - at, record
        at = record.end
    if gap is not None:
        yield gap, len(data) - gap, problem


def _row(file: str, offset: int, length: int, found: Record | str) -> dict:
    row = {"file": file, "offset": offset, "length": length}
    if isinstance(found, str):
        return row | {"problem": found}
    get, payload = found.headers.get, found.block
    revisit = get("warc-type") == "revisit"
    http_size = None
    if get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http_size = re.search(rb"(?im)^content-length: *(\d+)", head)
    # A revisit holds no content: what it says of the content it refers to stands instead.
    digest = get("warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
    size = (int(http_size[1]) if http_size else None) if revisit else len(payload)
    return row | {
        "type": get("warc-type"), "record_id": get("warc-record-id"), "uri": get("warc-target-uri"), "refers_to": get("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload,
    }


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives, and one per gap: ``problem`` is null for records.

    ``offset`` and ``length`` are places in the file as stored; ``payloads``: also return the contents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(_COLUMNS) if payloads else list(_COLUMNS)[:-1]
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for found in salvage(content.as_py() or b""):
                    rows.append(_row(file, *found))
                    held += found[1]
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], _COLUMNS[n]) for n in names], names=names)
                        rows, held = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], _COLUMNS[n]) for n in names], names=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD if payloads else RECORD.removesuffix(", payload binary"))


def quarantined(records: DataFrame) -> DataFrame:
    """The gaps among the rows that ``read_archive`` returns."""
    return records.filter("problem is not null").select("file", "offset", "length", "problem")


def log_gaps(records: DataFrame) -> None:
    """Logs how many gaps there are in each archive and how many bytes they take, the worst first."""
    gaps = quarantined(records).groupBy("file").agg(F.count("*").alias("gaps"), F.sum("length").alias("bytes"))
    for row in gaps.orderBy(F.desc("bytes"), "file").limit(LOGGED_FILES).collect():
        LOG.warning("%s: %d gaps, %d bytes", row["file"], row["gaps"], row["bytes"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through a WARC archive: its content's size and digest, and what it revisits."""
    folder = fresh_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder, compressed=True)
    records = stored(read_archive(spark, folder, payloads=False), "archived-records")
    log_gaps(records)
    records = records.filter("problem is null")
    number = {c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1) for c in ("record_id", "refers_to")}
    return records.select(
        F.when(number["record_id"] != "", number["record_id"]).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(number["refers_to"] != "", number["refers_to"]).cast("long").alias("refers_to"),
    )
