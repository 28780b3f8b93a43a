"""Token ids of a corpus as compact binary files, in the order of its documents.

A file holds the ids of consecutive documents. Ids are replaced by their rank of frequency in the
file, so that common ones are small, and each rank takes one to four bytes. The lengths stand apart
from the data: two bits for each rank, four ranks in a control byte. A reader looks the lengths up
in a table and gathers all ranks at once, without a loop over tokens.

Layout, all numbers little-endian: `MAGIC`; documents, tokens, distinct ids, data bytes (uint64
each); the distinct ids by rank (uint32); doc_id (int64) and whether there is one (uint8) for each
document; its number of tokens (int64); control bytes; data bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.storage import new_folder, opened, put
from shoplake.llm.textbytes import slices
from shoplake.llm.tokens import BATCH_BYTES, ENCODING, encoder, tokenizer_path

MAGIC = b"RANKTOK1"
FILE_TOKENS = 8_000_000  # a file is closed after the batch that reaches this
LENGTHS = np.array([[(control >> 2 * k & 3) + 1 for k in range(4)] for control in range(256)], np.uint8)
KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of the ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control, ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The `n` ranks that `pack_ranks` coded."""
    size = LENGTHS[control].ravel()[:n]
    ends = np.cumsum(size, dtype=np.int64)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    anywhere = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))  # four bytes from every place
    return anywhere[ends - size] & KEEP[size]


def to_file(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """The parts of one file."""
    frequency = np.bincount(ids)
    by_rank = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = pack_ranks(rank[ids])
    yield MAGIC + np.array([len(counts), len(ids), len(by_rank), len(data)], "<u8").tobytes()
    yield by_rank.astype("<u4").tobytes()
    yield doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
    yield doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
    yield counts.astype("<i8").tobytes()
    yield control.tobytes()
    yield data.tobytes()


def from_file(raw: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """doc_id, all ids, and the number of ids of each document."""
    if raw[:8] != MAGIC:
        raise ValueError("not a file of ranked token ids")
    docs, tokens, distinct, size = (int(x) for x in np.frombuffer(raw, "<u8", 4, 8))
    at = 40

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(raw, kind, n, at)
        at += out.nbytes
        return out

    by_rank, doc_ids, known, counts = take("<u4", distinct), take("<i8", docs), take("u1", docs), take("<i8", docs)
    ranks = unpack_ranks(take("u1", -(-tokens // 4)), take("u1", size), tokens)
    if at != len(raw):
        raise ValueError(f"{len(raw) - at} bytes after the end")
    return pa.array(doc_ids, mask=known == 0), by_rank[ranks], counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS) -> list[tuple[str, int]]:
    """Write the ids of each document's whole text, and `end_id` after them, in ascending order of doc_id.

    A null text is empty, a null doc_id comes first, rows with the same doc_id all stay, in the order
    of their texts; other columns are ignored. Returns each file's address and its number of ids, in order.
    """

    def write(batches):
        part, file, kept, written = TaskContext.get().partitionId(), 0, [], []
        encode = encoder(tokenizer).encode

        def close():
            nonlocal file, kept
            address = f"{folder}/{part:06d}-{file:06d}.tokens"
            ids = np.concatenate([x[1] for x in kept])
            put(address, to_file(pa.concat_arrays([x[0] for x in kept]), ids, np.concatenate([x[2] for x in kept])))
            written.append((part, file, address, len(ids)))
            file, kept = file + 1, []

        for batch in slices(batches, limit=BATCH_BYTES):
            ids, at = encode(batch.column("text"))
            kept.append((batch.column("doc_id").cast(pa.int64()), np.insert(ids, at[1:], end_id), np.diff(at) + 1))
            if sum(len(x[1]) for x in kept) >= file_tokens:
                close()
        if kept:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(zip(*written, strict=True) if written else [()] * 4, (pa.int32(), pa.int32(), pa.string(), pa.int64()), strict=True)], ["part", "file", "address", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(lean(write, ENCODING), "part int, file int, address string, tokens long").collect()  # a row for each file
    return [(x.address, x.tokens) for x in sorted(files)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """A row for each document of the files: doc_id, start (ids in all documents before it), n_tokens, and the
    CRC-32 of its ids as unsigned 32-bit little-endian numbers."""

    def read(batches):
        for batch in batches:
            for address, before in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
                with opened(address) as f:
                    doc_ids, ids, counts = from_file(f.read())
                ends = np.cumsum(counts)
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(before + ends - counts), pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    starts = np.cumsum([0, *(n for _, n in files)]).tolist()
    listed = spark.createDataFrame([(address, start) for (address, _), start in zip(files, starts, strict=False)], "address string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(lean(read), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, read back: where each document's ids stand and their checksum."""
    files = write_token_files(read_table(spark, tables, "documents"), new_folder(spark, "tokens"), tokenizer_path(), end_id=1)
    return read_token_files(spark, files)
