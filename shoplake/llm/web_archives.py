"""Web archives of pages (WARC 1.1), compressed with Zstandard record by record.

An archive begins with a skippable frame that holds a compression dictionary; then comes one frame
for each record, so that a reader may begin at any record. A page whose payload is the same as that
of another is a short `revisit` record, which names the other page's.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.llm.storage import new_folder, opened, put
from shoplake.llm.textbytes import slices

DICTIONARY_FRAME = 0x184D2A5D
LEAST_SHARED = 1000  # bytes of the smallest payload that is stored once for several pages
DICTIONARY_BYTES, TRAINING_BYTES = 64 << 10, 4 << 20  # an archive's dictionary, and what it is trained on
ARCHIVE_BYTES = 128 << 20  # uncompressed; an archive is closed after the batch that reaches this
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string, problem string"


def with_originals(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """page_id, url and html of each page, and `refers_to`: the largest page_id with the same payload, if that is another page.

    Payloads under `least` bytes are never shared. Rows that repeat the largest page_id all keep their payload.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = pages.filter(F.octet_length("html") >= least).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null").drop("n")
    other = ~F.col("refers_to").eqNullSafe(F.col("page_id"))
    return pages.join(shared, "digest", "left").select("page_id", "url", "html", F.when(other, F.col("refers_to")).alias("refers_to"))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the full payload's length and digest but not the payload."""
    payload = html.encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": REVISIT}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, trained on the first records, then the records."""
    first, size = [], 0
    for x in records:
        first.append(x)
        size += len(x)
        if size >= TRAINING_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few records to learn from
        trained = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)
    raw = trained.as_bytes()
    yield DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    for x in itertools.chain(first, records):
        yield packer.compress(x)


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, each from a frame of its own; one that is cut off raises ValueError."""
    head = stream.read(8)
    waiting, dictionary = head, None
    if int.from_bytes(head[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(head[4:], "little")
        raw = stream.read(size)
        if len(raw) < size:
            raise ValueError("the archive ends within its dictionary")
        if raw[:4] == zstandard.FRAME_HEADER:
            raw = zstandard.ZstdDecompressor().decompress(raw, max_output_size=1 << 27)
        dictionary, waiting = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while waiting := waiting or stream.read(1 << 16):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data if frame.eof else stream.read(1 << 16)
            if not frame.eof and not waiting:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def _sha1(stated: str) -> str | None:
    """A digest header's SHA-1 in lower-case hex; archives write it in base 32 or in hex. Null for anything else."""
    kind, _, value = stated.rpartition(":")
    if kind.lower() not in ("", "sha1", "sha-1"):
        return None
    if re.fullmatch("[0-9a-fA-F]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[a-zA-Z2-7]{32}", value) else None


def parse(raw: bytes) -> tuple:
    """A row of `RECORD`; `problem` says what is wrong with a record's headers, lengths or digest, else it is null.

    Records of other writers may lack a payload digest, which is then taken from a response's payload, or the length of
    that payload; and they may have ids that name no page, which are null here. Only responses have an html.
    """
    head, parted, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]
    length, kind = fields.get("content-length", ""), fields.get("warc-type")
    if not parted or not re.match(rb"WARC/1\.[01]\r\n", head):
        return (None,) * 7 + ("no WARC header",)
    if missing or not re.fullmatch("[0-9]+", length):
        return (None,) * 7 + (f"header lacks {', '.join(missing) or 'a content length'}",)
    block, end = rest[: int(length)], rest[int(length) :]
    http, _, payload = block.partition(b"\r\n\r\n")
    full = _fields(http).get("content-length") if kind in ("response", "revisit") else None
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?[0-9]+)>", fields.get(name, ""))) else None
    size = int(full) if full and re.fullmatch("[0-9]+", full) else len(payload) if kind == "response" and full is None else None
    own = hashlib.sha1(payload).hexdigest() if kind == "response" else None
    digest = _sha1(fields["warc-payload-digest"]) if "warc-payload-digest" in fields else own
    problem = None
    if len(block) != int(length) or end != b"\r\n\r\n":
        problem = f"{len(rest) - 4} bytes, not {length}, before the end"
    elif full is not None and size is None or own and len(payload) != size:
        problem = f"payload has {len(payload)} bytes, not {full}"
    elif digest is None and "warc-payload-digest" in fields:
        problem = "payload digest is no SHA-1"
    elif own and digest != own:
        problem = "payload doesn't match its digest"
    elif kind == "revisit" and not {"warc-refers-to", "warc-refers-to-target-uri", "warc-payload-digest"} & fields.keys():
        problem = "revisit names no other record"
    html = payload.decode("utf-8", "replace") if kind == "response" else None
    return number("warc-record-id"), fields.get("warc-target-uri"), size, digest, kind, number("warc-refers-to"), html, problem


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> list[str]:
    """Write a record for each page (page_id, url, html; others are ignored) and return the archives' addresses.

    A null html is an empty payload, a null url about:blank. `date` is the time that all records carry.
    """

    def write(batches):
        part, written = TaskContext.get().partitionId(), []
        rows = (x for batch in slices(batches, "html") for x in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "html", "refers_to")), strict=True))
        records = (record(*x, date) for x in rows)
        for first in records:
            room = archive_bytes

            def some(first=first):
                nonlocal room
                for x in itertools.chain([first], records):
                    room -= len(x)
                    yield x
                    if room <= 0:
                        return

            written.append(f"{folder}/{part:06d}-{len(written):06d}.warc.zst")
            put(written[-1], archive(some()))
        yield pa.RecordBatch.from_arrays([pa.array(written, pa.string())], ["address"])

    return sorted(x.address for x in with_originals(pages).mapInArrow(write, "address string").collect())  # a row for each archive


def read_archives(spark: SparkSession, addresses: list[str]) -> DataFrame:
    """A row for each record; those that break the format say so in `problem`."""

    def read(batches):
        for batch in batches:
            for address in batch.column(0).to_pylist():
                with opened(address) as stream:
                    records = map(parse, read_archive(stream))
                    while rows := list(itertools.islice(records, 500)):
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names, kinds = zip(*((x.split()[0], {"long": pa.int64(), "string": pa.string()}[x.split()[1]]) for x in RECORD.split(", ")), strict=True)
    listed = spark.createDataFrame([(x,) for x in addresses], "address string")
    return listed.repartition(max(1, len(addresses))).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages of a folder, written as archives and read back: size, digest, kind and original of each."""
    addresses = write_archives(read_table(spark, tables, "pages"), new_folder(spark, "archives"))
    return read_archives(spark, addresses).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
