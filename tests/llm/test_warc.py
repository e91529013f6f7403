"""Pages are made up, and archives are damaged on purpose."""

import gzip
import hashlib

from daily_rollup.llm.warc import archived_pages, log_gaps, quarantined, read_archive, salvage, write_archive
from daily_rollup.workspace import fresh_dir


def _record(body: bytes, kind: str = "resource") -> bytes:
    digest = hashlib.sha256(body).hexdigest()
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


RECORDS = [_record(b"first"), _record(b"holds WARC/1.1\r\n inside"), _record(b""), _record(b"last")]


def _blocks(data):
    return [found.block if not isinstance(found, str) else (at, length) for at, length, found in salvage(data)]


def test_reader_goes_on_after_damage():
    start = len(RECORDS[0])
    assert _blocks(b"".join(RECORDS)) == [b"first", b"holds WARC/1.1\r\n inside", b"", b"last"]
    flipped = RECORDS[1].replace(b"holds", b"HOLDS")
    assert _blocks(RECORDS[0] + flipped + RECORDS[3]) == [b"first", (start, len(flipped)), b"last"]
    assert _blocks(RECORDS[0] + RECORDS[1][:-9] + RECORDS[3]) == [b"first", (start, len(RECORDS[1]) - 9), b"last"]
    assert _blocks(RECORDS[0] + RECORDS[3][:-5]) == [b"first", (start, len(RECORDS[3]) - 5)]
    assert _blocks(b"no archive") == [(0, 10)] and _blocks(b"") == []


def test_a_damaged_start_costs_only_the_damaged_bytes(caplog, spark):
    packed = gzip.compress(b"packed page") * 3
    records = [_record(b"x" * 3000), *(_record(packed + bytes([i])) for i in range(10))]
    data = b"".join(records)
    assert _blocks(b"\xff" * 2000 + data[2000:]) == [(0, len(records[0])), *(packed + bytes([i]) for i in range(10))]
    members = b"".join(map(gzip.compress, records))
    assert _blocks(b"\xff" * 5 + members[5:])[1:] == [packed + bytes([i]) for i in range(10)]
    gaps = spark.createDataFrame([("a.warc", 0, 70, "torn"), ("a.warc", 90, 5, "torn"), ("b.warc", 0, 9, None)], "file string, offset long, length long, problem string")
    log_gaps(gaps)
    assert caplog.messages == ["a.warc: 2 gaps, 75 bytes"]


def test_compressed_archives_are_salvaged_by_member():
    members = [gzip.compress(r) for r in RECORDS]
    broken = members[1][:20] + b"\x00\x01\x02" + members[1][23:]
    assert _blocks(b"".join(members)) == [b"first", b"holds WARC/1.1\r\n inside", b"", b"last"]
    assert _blocks(members[0] + broken + members[3]) == [b"first", (len(members[0]), len(broken)), b"last"]


def test_sound_records_of_a_damaged_member_are_kept():
    flipped = RECORDS[1].replace(b"holds", b"HOLDS")
    whole = gzip.compress(RECORDS[0] + flipped + RECORDS[3])
    assert _blocks(whole) == [b"first", (0, len(whole)), b"last"]
    torn = gzip.compress(b"".join(RECORDS))[:-6]
    assert _blocks(torn + whole) == [b"first", b"holds WARC/1.1\r\n inside", b"", b"last", (0, len(torn)), b"first", (len(torn), len(whole)), b"last"]


def test_damage_in_a_compressed_archive_costs_one_page(spark):
    folder = fresh_dir(spark, "warc")
    pages = [(i, "http://a", f"page {i} " * 20) for i in range(30)] + [(30, "http://b", "long " * 3_500_000)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder, compressed=True)
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(folder).collect()]
    assert sorted(len(f.block) for data in files for _, _, f in salvage(data)) == sorted(len(f.block) for data in files for _, _, f in salvage(gzip.decompress(data)))
    data = max(files, key=lambda d: sum(1 for _ in salvage(d)))
    places = [(at, length) for at, length, _ in salvage(data)]
    at, length = places[1]
    damaged = data[: at + length // 2] + b"\xff" * 8 + data[at + length // 2 + 8 :]
    found = list(salvage(damaged))
    assert [(a, n) for a, n, f in found if isinstance(f, str)] == [(at, length)] and len(found) == len(places)


def test_round_trip_with_revisits_and_gaps(spark):
    long = "é" * 60
    rows = [(3, "http://a/x y", long), (1, None, long), (2, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None), (6, "http://e", long + "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame([(*r, None) for r in rows], "page_id long, url string, html string, value string")
    folder = fresh_dir(spark, "warc")
    write_archive(pages, folder)
    records = read_archive(spark, folder).collect()
    by_id = {r["record_id"]: r for r in records}
    assert len(records) == 6 and all(r["problem"] is None for r in records)
    assert by_id["<urn:page:3>"]["type"] == "revisit" and by_id["<urn:page:3>"]["refers_to"] == "<urn:page:1>"
    assert by_id["<urn:page:3>"]["payload_bytes"] == 120 and by_id["<urn:page:3>"]["payload_digest"] == hashlib.sha256(long.encode()).hexdigest()
    assert by_id["<urn:page:1>"]["payload"].decode() == long and by_id["<urn:page:5>"]["payload"] == b""
    assert by_id["<urn:page:4>"]["type"] == "response" and by_id["<urn:page:6>"]["payload"].decode().endswith("WARC/1.1\r\n")
    spark.createDataFrame([("WARC/1.1 torn",)], "value string").write.mode("append").text(folder)
    gaps = quarantined(read_archive(spark, folder, payloads=False)).collect()
    assert [(r["offset"], r["length"]) for r in gaps] == [(0, 14)]


def test_pages_table(spark):
    data = fresh_dir(spark, "tables")
    spark.createDataFrame([(1, None, None)], "page_id long, url string, html string").limit(0).write.parquet(f"{data}/pages.parquet")
    assert archived_pages(spark, data).count() == 0
