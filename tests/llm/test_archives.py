"""ARC records of both versions as WARC records."""

from __future__ import annotations

import gzip
import zlib
from pathlib import Path

import pytest

from tickmetrics.llm.archives import convert_arc, read_warc, sha1_base32

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def opening(version, fields):
    body = b"%d 0 Made-up\n%s\n" % (version, fields)
    return b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(body), body)


def record(url, date, body, more=b"", length=None):
    return b"%s 10.0.0.1 %s text/html %s%d\n%s\n" % (url, date, more, len(body) if length is None else length, body)


def http(payload):
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


@pytest.fixture
def archives(tmp_path):
    more = b"200 - - 0 x.arc "
    page = "<p>Pagé</p>\r\n\r\nWARC/1.1\n".encode()
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.arc").write_bytes(
        opening(1, V1) + record(b"http://a/1", b"20010203040506", http(page)) + b"\nno header here\n"
        + record(b"http://a/2", b"20010203040507", http(b"")) + record(b"http://a/3", b"20010203040508", b"\x00\xffbytes")
    )
    (tmp_path / "in/two.arc.gz").write_bytes(gzip.compress(
        opening(2, V2) + record(b"http://b/1", b"20020203040506", http(page), more)
        + record(b"http://b/2", b"20020203040506", http(b"only " * 100_000), more)
        + record(b"http://b/3", b"20020203040507", http(b"cut"), more, 9999)
    ))
    (tmp_path / "in/empty.arc").write_bytes(b"")
    return str(tmp_path / "in"), page


def test_records_keep_their_content(spark, archives):
    path, page = archives
    rows = {r["target_uri"]: r for r in read_warc(spark, convert_arc(spark, path)).collect()}
    assert set(rows) == {"http://a/1", "http://a/2", "http://a/3", "http://b/1", "http://b/2", "http://b/3"}
    latest, earlier = rows["http://b/1"], rows["http://a/1"]
    assert (latest["record_type"], latest["payload"], latest["refers_to"]) == ("response", page, None)
    assert (earlier["record_type"], earlier["payload"], earlier["refers_to"]) == ("revisit", None, latest["record_id"])
    for row in (latest, earlier):
        assert (row["payload_bytes"], row["payload_digest"]) == (len(page), sha1_base32(page))
    assert earlier["date"] == "2001-02-03T04:05:06Z" and earlier["http_head"].startswith("HTTP/1.1 200 OK")
    assert (rows["http://a/2"]["payload_bytes"], rows["http://a/2"]["record_type"]) == (0, "response")
    assert (rows["http://a/3"]["payload"], rows["http://a/3"]["record_type"]) == (b"\x00\xffbytes", "resource")
    assert rows["http://b/2"]["payload"] == b"only " * 100_000
    assert rows["http://b/3"]["payload"].startswith(b"cut")


def members(data):
    """The bytes that each gzip member holds, and what follows the last."""
    found = []
    while data:
        unpacked = zlib.decompressobj(31)
        found.append(unpacked.decompress(data))
        data = unpacked.unused_data
    return found


def test_every_record_is_a_gzip_member(spark, archives):
    out = convert_arc(spark, archives[0])
    found = [m for file in Path(out.removeprefix("file:")).glob("part-*") for m in members(file.read_bytes()) if m]
    assert len(found) == 6 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in found)


def test_numbered_captures(spark, tmp_path):
    ids = [-(1 << 63), -1, 7, 253402300800, 1 << 62, (1 << 63) - 1]

    def page(i, payload):
        return b"HTTP/1.1 200 OK\r\nX-Nth: %d\r\n\r\n" % i + payload

    (tmp_path / "x.arc").write_bytes(opening(1, V1) + b"".join(
        record(b"http://x/%d" % (i % 3), b"20010203040506", page(i, b"same" if i != 7 else b"other")) for i in reversed(ids)
    ))
    rows = {int(r["http_head"].split("X-Nth: ")[1].split()[0]): r for r in read_warc(spark, convert_arc(spark, str(tmp_path), order_field="x-nth")).collect()}
    last = rows[ids[-1]]["record_id"]
    assert {i: r["refers_to"] for i, r in rows.items()} == {i: None if i in (7, ids[-1]) else last for i in ids}


def test_no_archives(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    assert read_warc(spark, convert_arc(spark, str(tmp_path))).count() == 0
