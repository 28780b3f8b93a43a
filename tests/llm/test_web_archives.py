"""Archives: exact round trips, shared payloads and damaged records."""

import base64
import hashlib
import io

import pytest
import zstandard

from shoplake.llm import web_archives
from shoplake.llm.storage import new_folder


def test_pages_round_trip(spark):
    # Made-up pages: a payload that four rows share, one of them repeated; short copies; nulls; odd addresses.
    big = "<p>é" * 500
    rows = [(1, "http://a/x y\n", big), (5, None, big), (5, None, big), (None, "u", big), (2, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "u", "")]
    rows += [(k, f"http://a/{k}", f"<html>{k}" + "common words of a page " * (k % 50)) for k in range(100, 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    addresses = web_archives.write_archives(pages, new_folder(spark, "archives"), archive_bytes=20_000)
    assert len(addresses) > 1
    got = web_archives.read_archives(spark, addresses).collect()
    assert all(r.problem is None for r in got)
    expected = []
    for page_id, _, html in rows:
        raw = (html or "").encode()
        other = 5 if html == big and page_id != 5 else None
        expected.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if other else "response", other, None if other else raw.decode()))
    key = lambda r: str(r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in got), key=key) == sorted(expected, key=key)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    addresses = web_archives.write_archives(pages, new_folder(spark, "archives"))
    assert web_archives.read_archives(spark, addresses).count() == 0


def test_damage_is_noticed():
    good = web_archives.record(1, "http://a", "<p>text</p>", None, "2024-01-01T00:00:00Z")
    assert web_archives.parse(good)[-1] is None
    for bad in (good.replace(b"<p>", b"<q>"), good[:-3], good + b"x", good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"X-Date"), b""):
        assert web_archives.parse(bad)[-1]
    raw = b"".join(web_archives.archive(iter([good] * 3)))
    assert list(web_archives.read_archive(io.BytesIO(raw))) == [good] * 3
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(web_archives.read_archive(io.BytesIO(raw[:-5])))
    without_dictionary = zstandard.compress(good) + zstandard.compress(good)
    assert list(web_archives.read_archive(io.BytesIO(without_dictionary))) == [good] * 2


def test_records_of_other_writers():
    # Made-up records as other programs write them.
    def made(kind, block, **fields):
        headers = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:0>", "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": len(block)}
        headers |= {k.replace("_", "-"): v for k, v in fields.items()}
        return "WARC/1.0\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>text"
    sha1 = hashlib.sha1(b"<p>text").hexdigest()
    base32 = base64.b32encode(bytes.fromhex(sha1)).decode()
    whole = (None, None, 7, sha1, "response", None, "<p>text", None)
    assert web_archives.parse(made("response", page)) == whole
    for stated in (f"sha1:{sha1}", f"sha1:{sha1.upper()}", f"sha1:{base32}", f"SHA1:{base32.lower()}", sha1):
        assert web_archives.parse(made("response", page, WARC_Payload_Digest=stated)) == whole
    for odd in ("sha1:", "sha1:xyz", "sha1:" + "1" * 32, "sha256:" + "0" * 64, "sha1:" + "0" * 40, "é"):
        assert web_archives.parse(made("response", page, WARC_Payload_Digest=odd))[-1]
    assert web_archives.parse(made("warcinfo", b"software: x"))[2:] == (None, None, "warcinfo", None, None, None)
    assert web_archives.parse(made("request", b"GET / HTTP/1.1\r\n\r\n"))[-1] is None
    assert web_archives.parse(made("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", WARC_Payload_Digest=f"sha1:{base32}"))[2:] == (None, sha1, "revisit", None, None, None)
    assert web_archives.parse(made("revisit", b""))[-1]
