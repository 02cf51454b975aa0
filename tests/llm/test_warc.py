import base64
import gzip
import hashlib
import os
import time
import zlib

from toxlake.llm import warc

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, captures):
    """An ARC file made up for the test from ``(url, date, block)``."""
    block = f"{version} 0 Test\n{FIELDS[version]}\n".encode()
    extra = "" if version == 1 else "200 - - 0 x.arc "
    out = f"filedesc://x.arc 0.0.0.0 20010203 text/plain {extra}{len(block)}\n".encode() + block + b"\n"
    for url, date, body in captures:
        out += f"{url} 192.0.2.7 {date} text/html {extra}{len(body)}\n".encode() + body + b"\n"
    return out


def converted(spark, folder, files):
    rows = [(key, f"f{i}", content) for i, (key, content) in enumerate(files)]
    captures = warc.read_arc(spark.createDataFrame(rows, "page_id long, path string, content binary"), "page_id")
    warc.write_warc(warc.as_warc(captures), folder)
    return sorted(warc.read_warc(spark, folder).where("record_type <> 'warcinfo'").collect(), key=str)


def test_round_trip_of_both_versions(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    odd = bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.0\r\n\r\n"
    files = [(7, arc(1, [("http://a.b/c d", "20240102030405", http + odd)])), (3, arc(2, [("http://a.b/", "2024", http + odd)])),
             (5, gzip.compress(arc(2, [("-", "20240102030405", http)]))), (9, arc(1, [("http://plain/", "20240102030405", b"text")])),
             (3, arc(2, [("http://a.b/", "2024", http + odd)])), (8, arc(1, [])), (None, None), (4, arc(1, [("http://e/", "20240102030405", b"")]))]
    rows = converted(spark, str(tmp_path / "w"), files)
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    got = sorted((r["key"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows if r["record_type"] == "response")
    assert got == [(3, len(odd), digest(odd), "response", None), (4, 0, digest(b""), "response", None), (9, 4, digest(b"text"), "response", None)]
    again = sorted((r["key"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in rows if r["record_type"] == "revisit")
    assert again == [(3, len(odd), digest(odd), 3), (5, 0, digest(b""), 4), (7, len(odd), digest(odd), 3)]
    assert {r["url"] for r in rows} == {"http://a.b/c d", "http://a.b/", None, "http://plain/", "http://e/"}
    assert {r["date"] for r in rows} == {"2024-01-02T03:04:05Z", "2024-01-01T00:00:00Z"}


def test_record_shorter_than_declared(spark, tmp_path):
    whole = arc(1, [("http://a/", "20240102030405", b"0123456789")])
    assert [r["payload_bytes"] for r in converted(spark, str(tmp_path / "w"), [(1, whole[:-5])])] == [6]


def test_no_archives(spark, tmp_path):
    assert converted(spark, str(tmp_path / "w"), [(1, None)]) == []


def test_damaged_lines_are_reported_and_passed_over(spark):
    """The lines between the records are made up as damage."""
    good = arc(1, [("http://a/", "20240102030405", b"one"), ("http://b/", "20240102030405", b"two")])
    broken = good.replace(b"\nhttp://b/", b"\nnot a header\n\nhttp://x/ 1.2.3.4 today text/html 5\nhttp://b/")
    rows = warc.read_arc(spark.createDataFrame([(1, "f", broken), (2, "g", b"no archive at all")], "k long, path string, content binary"), "k").collect()
    assert [(r["url"], bytes(r["payload"])) for r in rows if r["payload_digest"]] == [("http://a/", b"one"), ("http://b/", b"two")]
    lost = {r["path"]: r for r in rows if r["problem"]}
    assert bytes(lost["f"]["payload"]) == b"not a header\n\nhttp://x/ 1.2.3.4 today text/html 5\n"
    assert broken[lost["f"]["position"]:].startswith(b"not a header") and bytes(lost["g"]["payload"]) == b"no archive at all"


def test_compression_that_breaks_off():
    data = b"".join(gzip.compress(part) for part in (arc(1, [("http://a/", "20240102030405", b"one")]), os.urandom(1000)))
    assert [r.get("url") for r in warc.arc_records(data[:-500])][:2] == ["filedesc://x.arc", "http://a/"]


def test_time_grows_with_the_number_of_members():
    def seconds(n):
        member = gzip.compress(b"http://a/ 192.0.2.7 20240102030405 text/html 2000\n" + os.urandom(2000) + b"\n")
        start = time.process_time()
        assert sum(1 for _ in warc.arc_records(member * n)) == n
        return time.process_time() - start

    seconds(100)
    assert seconds(16000) < 4 * 3 * max(seconds(4000), 0.05)


def test_each_record_is_a_gzip_member(spark, tmp_path):
    """One record is so long that the last byte of its member isn't 0."""
    captures = [("http://a/", "20240102030405", b"one"), ("http://long/", "20240102030405", bytes(17 << 20)), ("http://c/", "20240102030405", b"three")]
    rows = converted(spark, str(tmp_path / "w"), [(1, arc(1, captures))])
    assert sorted(r["payload_bytes"] for r in rows) == [3, 5, 17 << 20]
    starts = []
    for file in sorted((tmp_path / "w").glob("part-*")):
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            starts.append(member.decompress(data)[:60])
            assert member.eof
            data = member.unused_data
    assert sorted(s.split(b"\r\n")[1] for s in starts if s) == [b"WARC-Type: response"] * 3 + [b"WARC-Type: warcinfo"]
    assert starts.count(b"") == 1
