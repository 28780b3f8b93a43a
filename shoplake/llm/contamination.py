"""Finding passages of benchmark items in documents.

An item's windows are its runs of 13 consecutive words, or all its words if there are fewer. A
document contains a window if the same words stand there in the same order. Word pairs are the
tokens of a prefix-filtered join: as a window must be contained whole, its rarest pair alone is a
necessary prefix. Documents are searched for these pairs only; where one stands, its place in the
window gives the place of the window, which must lie within the document, and is then compared
word by word.

The benchmark is taken in blocks of bounded size. Each block is broadcast, and the documents pass by
it in one scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.storage import stored
from shoplake.llm.textbytes import ASCII_SEPARATORS, Words, words_table, slices, window_hashes, words

WINDOW = 13
BLOCK_BYTES = 16 << 20  # benchmark text that is broadcast at once
TABLE = words_table(ASCII_SEPARATORS)
FOUND = T.StructType().add("n_words", "long").add("n_hit", "long").add("spans", T.ArrayType(T.StructType().add("first", "long").add("last", "long"))).add("items", T.ArrayType(T.StringType()))
SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])


@dataclass
class Block:
    """Windows of some benchmark items; `tokens` are the hashes of their word pairs, or of lone words."""

    names: list[str]
    hashes: np.ndarray  # of all words of the items
    start: np.ndarray  # of each window, among these words
    size: np.ndarray
    item: np.ndarray
    tokens: np.ndarray
    token_sizes: list[int]
    by_token: np.ndarray | None = None  # windows in the order of their prefix
    place: np.ndarray | None = None  # of the prefix within each of these
    first: np.ndarray | None = None  # of each token's windows, and the end

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> Block:
        found = words(pa.array([text for _, text in items], pa.string()), TABLE)
        count = np.diff(found.first)
        size = np.minimum(count, window)
        n = np.where(count, count - size + 1, 0)
        item = np.repeat(np.arange(len(items)), n)
        start = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        sizes = sorted({min(2, x) for x in size.tolist()} - {0})
        tokens = [_tokens(found, k)[1] for k in sizes]
        return cls([name for name, _ in items], found.hashes, start, size[item], item, np.unique(np.concatenate([*tokens, np.zeros(0, np.uint64)])), sizes)

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest token as its prefix; a window with a token that no document has is dropped."""
        best, place = np.full(len(self.start), np.iinfo(np.int64).max), np.zeros(len(self.start), np.int64)
        token = np.zeros(len(self.start), np.int64)
        for k in self.token_sizes:
            hashes = window_hashes(self.hashes, k)
            for j in range(int(self.size.max(initial=0)) - k + 1):
                at = np.flatnonzero((np.minimum(self.size, 2) == k) & (j + k <= self.size))
                which = np.searchsorted(self.tokens, hashes[self.start[at] + j])
                better = counts[which] < best[at]
                best[at[better]], place[at[better]], token[at[better]] = counts[which[better]], j, which[better]
        order = np.argsort(token, kind="stable")
        self.by_token = order[best[order] > 0]
        self.place = place[self.by_token]
        self.first = np.searchsorted(token[self.by_token], np.arange(len(self.tokens) + 1))


def _tokens(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the tokens of `size` words that lie within one text."""
    hashes = window_hashes(found.hashes, size)
    at = np.flatnonzero(found.left()[: len(hashes)] >= size)
    return at, hashes[at]


def _hits(found: Words, block: Block, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the block's tokens in the texts, and which token each is; `wanted` rules most words out at once."""
    for size in block.token_sizes:
        at, hashes = _tokens(found, size)
        near = np.flatnonzero(wanted[hashes >> np.uint64(44)])
        which = np.minimum(np.searchsorted(block.tokens, hashes[near]), len(block.tokens) - 1)
        same = block.tokens[which] == hashes[near]
        yield at[near[same]], which[same]


def _wanted(block: Block) -> np.ndarray:
    wanted = np.zeros(1 << 20, bool)
    wanted[block.tokens >> np.uint64(44)] = True
    return wanted


def _windows(found: Words, block: Block, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of each window that occurs in the texts."""
    starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = found.left() + np.arange(len(found.starts))
    begins = np.repeat(found.first[:-1], np.diff(found.first))
    for at, token in _hits(found, block, wanted):
        n = block.first[token + 1] - block.first[token]
        entry = np.repeat(block.first[token] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, window = np.repeat(at, n), block.by_token[entry]
        start = at - block.place[entry]
        fits = (start >= begins[at]) & (start + block.size[window] <= ends[at])
        start, window = start[fits], window[fits]
        for j in range(int(block.size.max(initial=0))):
            longer = j < block.size[window]
            k = np.where(longer, j, 0)
            same = found.hashes[start + k] == block.hashes[block.start[window] + k]
            start, window = start[same], window[same]
        starts.append(start)
        windows.append(window)
    return np.concatenate(starts), np.concatenate(windows)


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _mark(found: Words, block: Block, wanted: np.ndarray, before: pa.StructArray | None) -> pa.StructArray:
    """A row of FOUND for each text, together with what earlier blocks have found."""
    n = len(found.first) - 1
    start, window = _windows(found, block, wanted)
    end = start + block.size[window]
    pairs = np.unique(np.stack([np.searchsorted(found.first, start, "right") - 1, block.item[window]], 1), axis=0)
    names = {(int(row), block.names[item]) for row, item in pairs}
    if before is not None:
        spans, items = before.field("spans"), before.field("items")
        base = found.first[np.repeat(np.arange(n), spans.value_lengths().to_numpy())]
        flat = spans.flatten()
        start = np.concatenate([start, base + flat.field("first").to_numpy()])
        end = np.concatenate([end, base + flat.field("last").to_numpy() + 1])
        names |= {(row, name) for row, own in enumerate(items.to_pylist()) for name in own}
    total = len(found.starts)
    hit = np.cumsum(np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1))[:total] > 0
    edge = np.zeros(total + 1, bool)
    edge[found.first] = True
    begin = hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]]))
    stop = hit & (edge[1:] | ~np.concatenate([hit[1:], [False]]))
    firsts, lasts = np.flatnonzero(begin), np.flatnonzero(stop)
    owner = np.searchsorted(found.first, firsts, "right") - 1
    inside = np.concatenate([[0], np.cumsum(hit)])[found.first]
    names = sorted(names)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(found.first), pa.int64()),
            pa.array(np.diff(inside), pa.int64()),
            _lists(owner, n, pa.StructArray.from_arrays([pa.array(firsts - found.first[owner]), pa.array(lasts - found.first[owner])], fields=list(SPAN))),
            _lists(np.array([row for row, _ in names], np.int64), n, pa.array([name for _, name in names], pa.string())),
        ],
        [f.name for f in FOUND],
    )


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Block]:
    items, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        items.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield Block.of(items, window)
            items, size = [], 0
    yield Block.of(items, window)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, name: str = "found") -> DataFrame:
    """The documents with a struct column `name`: n_words, n_hit (words inside any window), the spans of these
    words, and the item_id of every item that has a window there.

    A null or empty text has no words and no hits. An item_id that is null counts as an empty string; items
    with the same item_id count as one. A column of the documents called `name` is replaced.
    """
    docs, spark = docs.drop(name), docs.sparkSession
    previous = False
    for block in _blocks(benchmark, window, block_bytes):
        if previous:
            docs = stored(docs, "marked")
        scan = spark.sparkContext.broadcast((block, _wanted(block)))  # at most block_bytes of text and its index

        def count(batches, scan=scan):
            block, wanted = scan.value
            total = np.zeros(len(block.tokens), np.int64)
            for batch in slices(batches):
                for _, token in _hits(words(batch.column("text"), TABLE), block, wanted):
                    total += np.bincount(token, minlength=len(total))
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

        counts = np.zeros(len(block.tokens) + 1, np.int64)
        if len(block.tokens):
            for token, n in docs.select("text").mapInArrow(lean(count), "token long, n long").groupBy("token").agg(F.sum("n")).collect():
                counts[token] = n
        block.order(counts)
        search = spark.sparkContext.broadcast((block, _wanted(block)))

        def mark(batches, search=search, previous=previous):
            block, wanted = search.value
            for batch in slices(batches):
                before = batch.column(name) if previous else None
                rest = batch.drop_columns([name]) if previous else batch
                column = _mark(words(batch.column("text"), TABLE), block, wanted, before)
                yield pa.RecordBatch.from_arrays([*rest.columns, column], [*rest.schema.names, name])

        plain = docs.drop(name)
        docs = docs.select(*plain.columns, *[name] * previous).mapInArrow(lean(mark), T.StructType([*plain.schema, T.StructField(name, FOUND)]))
        previous = True
    return docs


def is_contaminated(name: str = "found"):
    """At least a twentieth of the words lie in benchmark windows."""
    return (F.col(f"{name}.n_hit") > 0) & (F.col(f"{name}.n_hit") * 20 >= F.col(f"{name}.n_words"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For all documents of a folder how many words stand in benchmark windows, and of which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, tables, "benchmark"))
    items = F.array_join(F.array_sort("found.items"), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
