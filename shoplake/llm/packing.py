"""Packing tokenised documents into training sequences of a fixed length.

Sum-of-squares packing keeps, for each residual gap, the number of open sequences that have it, and
puts a piece where the sum of these numbers' squares becomes smallest. That avoids many sequences
with the same gap, which only pieces of one length could fill.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.textbytes import slices
from shoplake.llm.tokens import BATCH_BYTES, ENCODING, encoder, tokenizer_path

LENGTH = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_DOCUMENTS = 60_000  # documents packed together in one task; each task leaves a few sequences unfilled


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Each document's ids and `end_id`, cut into pieces of `length` ids, the last of which may be shorter.

    A null text is empty and gives one piece with `end_id` alone; a null doc_id stays null.
    """

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in slices(batches, limit=BATCH_BYTES):
            ids, at = encode(batch.column("text"))
            ids, sizes = np.insert(ids, at[1:], end_id).astype("<u4"), np.diff(at) + 1
            n = -(-sizes // length)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            sizes_of = np.minimum(length, sizes[row] - piece * length)
            begins = (np.cumsum(sizes) - sizes)[row] + piece * length
            raw = memoryview(ids).cast("B")
            sums = [zlib.crc32(raw[4 * b : 4 * (b + k)]) for b, k in zip(begins.tolist(), sizes_of.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(sizes_of), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(lean(cut, ENCODING), PIECES)


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed in the given order; longest first wastes least.

    A new sequence begins only where no open one has room.
    """
    open_ = np.zeros(length + 1, np.int64)  # open sequences by gap; full ones don't count
    waiting: list[list[int]] = [[] for _ in range(length + 1)]
    sequence, offset, made = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, size in enumerate(sizes.tolist()):
        fits = open_[size:length]
        change = open_[: length - size] - fits + 1  # half of how the sum of squares changes if gap g becomes g - size
        change[:1] = -fits[:1]  # a full sequence leaves the sum
        change[fits == 0] = never
        best = int(change.argmin()) if size < length else 0
        if size < length and change[best] < never:
            gap = best + size
            sequence[i] = waiting[gap].pop()
            open_[gap] -= 1
        else:
            gap, sequence[i], made = length, made, made + 1
        offset[i] = length - gap
        if gap > size:
            waiting[gap - size].append(int(sequence[i]))
            open_[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """The pieces with the sequence_id and the offset that each gets; every sequence is filled from 0 without gaps.

    Pieces are dealt out evenly to `groups` tasks, and each packs its own, so at most a few sequences
    for each group stay partly empty. Only lengths and names of pieces travel, not their ids.
    """

    def pack_group(batches):
        table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = place(table.column("length").to_numpy(), length)
        sequence += TaskContext.get().partitionId() << 40
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    return pieces.repartition(groups).mapInArrow(lean(pack_group), f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of a folder, tokenised and packed."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_path())


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = LENGTH, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """A row for each piece of each document: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    return pack(cut_pieces(docs, tokenizer, end_id, length), -(-docs.count() // group_documents) or 1, length)
