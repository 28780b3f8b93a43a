"""Removing passages that documents repeat, byte for byte.

A byte goes if a string of SPAN bytes around it also begins earlier: in a document with a smaller
doc_id, or further up in the same one. No task ever holds the corpus. Three steps narrow it down:

1. Every string of SPAN bytes is named by its anchor, the smallest hash among its fragments of GRAM
   bytes. Neighbouring strings share their anchor, so a document falls into short stretches with
   one anchor each, and equal strings have equal anchors. Only hashes of stretches are sent, by anchor. Of equal stretches
   all but the first are repeats as a whole.
2. Where different stretches have one anchor, copies begin, end or differ. Their texts are fetched,
   and an enhanced suffix array over the texts of many anchors gives all maximal repeats with all
   their occurrences; each but the first is removed.
3. An anchor with very many different stretches, as within a line that half of all documents hold,
   isn't gathered: its strings are sent one by one, each by its own hash, and settled as in step 1.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.storage import stored
from shoplake.llm.suffixes import maximal_repeats
from shoplake.llm.textbytes import flat, gram_hashes, prefix_sums, slices, span_hashes

SPAN, GRAM = 100, 24
CROWDED = 500  # different stretches of an anchor that are compared in one task
COMPARED_BYTES = 1 << 20  # of fetched text, about, for which a suffix array is made at once
TASK_DOCUMENTS = 4000
NO_ID = -(2**63)
OWN = ("__doc", "__copy", "__found")  # columns that stand beside those of the documents for a while

#: A stretch of `n` strings that begin from `start` on in the document (doc, copy).
STRETCH = np.dtype([("anchor", "<u8"), ("hash", "<u8"), ("doc", "<i8"), ("copy", "<i4"), ("start", "<i4"), ("n", "<i4")])
PACKED = "part int, stretches binary"
FINDINGS = "kind int, doc long, copy int, start int, n int, anchor long"
REPEAT, COMPARE, SCATTER = range(3)


def stretches(texts: pa.Array, docs: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """All stretches of the texts as an array of STRETCH."""
    raw, at = flat(texts)
    n = len(raw) - SPAN + 1
    if n <= 0:
        return np.zeros(0, STRETCH)
    sums = prefix_sums(raw)
    grams, width, wanted = gram_hashes(sums, GRAM), 1, SPAN - GRAM + 1
    low = grams
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[wanted - width : wanted - width + n])
    first = np.ones(n, bool)
    first[1:] = (low[1:] != low[:-1]) | (grams[: n - 1] == low[:-1])  # another fragment, or the same one further on
    first[at[:-1][at[:-1] < n]] = True
    begin = np.flatnonzero(first)
    text = np.searchsorted(at, begin, "right") - 1
    end = np.minimum(np.append(begin[1:], n), at[text + 1] - SPAN + 1)
    keep = end > begin
    begin, end, text = begin[keep], end[keep], text[keep]
    out = np.zeros(len(begin), STRETCH)
    out["anchor"], out["hash"] = low[begin], span_hashes(sums, begin, end + SPAN - 1)
    out["doc"], out["copy"], out["start"], out["n"] = docs[text], copies[text], begin - at[text], end - begin
    return out


def _sorted_by_hash(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows by anchor, hash, length and place; which of them equal one before that stands elsewhere."""
    rows = rows[np.lexsort((rows["start"], rows["copy"], rows["doc"], rows["n"], rows["hash"], rows["anchor"]))]
    new = np.ones(len(rows), bool)
    if len(rows):
        new[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in ("anchor", "hash", "n")], 0)
    head = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0)) if len(rows) else np.zeros(0, np.int64)
    return rows, np.any([rows[k] != rows[k][head] for k in ("doc", "copy", "start")], 0)


def _packed(rows: np.ndarray, parts: int):
    """Stretches packed by the part that their anchors belong to; repeats found on the way travel by document."""
    rows, later = _sorted_by_hash(rows)
    rows["anchor"][later], rows["hash"][later] = 0, 0
    part = np.where(later, rows["doc"] % parts, (rows["anchor"] >> np.uint64(20)).astype(np.int64) % parts)
    order = np.argsort(part, kind="stable")
    rows, cuts = rows[order], np.searchsorted(part[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([rows[cuts[k] : cuts[k + 1]].tobytes() for k in some], pa.binary())], ["part", "stretches"])


def _finding(kind: int | np.ndarray, rows: np.ndarray):
    columns = [np.broadcast_to(np.int32(kind), len(rows)), rows["doc"], rows["copy"], rows["start"], rows["n"], rows["anchor"].view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["kind", "doc", "copy", "start", "n", "anchor"])


def _settle(batches):
    """Whole repeats, and the first of each different stretch that shares its anchor with others."""
    blobs = [x.as_buffer() for batch in batches for x in batch.column("stretches")]
    rows = np.concatenate([np.frombuffer(x, STRETCH) for x in blobs] or [np.zeros(0, STRETCH)])
    known = rows["anchor"] == 0
    yield _finding(REPEAT, rows[known])
    rows, later = _sorted_by_hash(rows[~known])
    yield _finding(REPEAT, rows[later])
    rows = rows[~later]
    _, which, count = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
    count = count[which]
    for kind, chosen in ((COMPARE, (count > 1) & (count <= CROWDED)), (SCATTER, count > CROWDED)):
        yield _finding(kind, rows[chosen])


def _compare(batches):
    """Repeats among the fetched texts of a task, some anchors at a time."""
    batches = list(batches)
    if not sum(x.num_rows for x in batches):
        return
    table = pa.Table.from_batches(batches).sort_by("part")
    del batches
    part = table.column("part").to_numpy()
    size = np.cumsum(pc.binary_length(table.column("bytes")).to_numpy())
    begin = 0
    while begin < len(part):
        full = np.searchsorted(size, (size[begin - 1] if begin else 0) + COMPARED_BYTES)
        end = int(np.searchsorted(part, part[min(full, len(part) - 1)], "right"))  # an anchor lies in one part
        yield _repeats_of(table.slice(begin, end - begin))
        begin = end


def _repeats_of(table: pa.Table) -> pa.RecordBatch:
    texts = table.column("bytes").combine_chunks()
    raw, at = flat(texts)
    size = np.diff(at)
    data = np.insert(raw, at[1:], 0)
    left = np.repeat(at[1:] + np.arange(len(size)), size + 1) - np.arange(len(data))
    doc, copy, start = (table.column(k).to_numpy() for k in ("doc", "copy", "start"))
    _, document = np.unique(np.stack([doc, copy.astype(np.int64)], 1), axis=0, return_inverse=True)
    owner = np.repeat(np.arange(len(size)), size + 1)
    place = (document.ravel().astype(np.int64)[owner] << 32) + start[owner] + np.arange(len(data)) - (at[:-1] + np.arange(len(size)))[owner]
    order, groups = maximal_repeats(data, left, SPAN)
    found, length = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n, begin, end in groups:
        at_ = order[begin:end]
        places = place[at_]
        again = at_[places != places.min()]
        found.append(again)
        length.append(np.full(len(again), n))
    found, length = np.concatenate(found), np.concatenate(length)
    rows = np.zeros(len(found), STRETCH)
    rows["doc"], rows["copy"], rows["n"] = doc[owner[found]], copy[owner[found]], length - SPAN + 1
    rows["start"] = place[found] & 0xFFFFFFFF
    return _finding(REPEAT, rows)


def _search(docs: DataFrame, finish, schema: T.StructType) -> DataFrame:
    """`finish` makes the result from a batch of documents and the spans to remove from each."""
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // TASK_DOCUMENTS))
    repeated_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), (F.hash("text") if repeated_ids else F.lit(0)).alias("copy")]
    texts = docs.select(*key, "text")

    def cut(batches):
        for batch in slices(batches):
            yield _packed(stretches(batch.column("text"), batch.column("doc").to_numpy(), batch.column("copy").to_numpy()), 16 * parts)

    settled = stored(texts.mapInArrow(lean(cut), PACKED).repartition(parts, "part").mapInArrow(lean(_settle), FINDINGS), "stretches")
    asked = settled.filter(F.col("kind") != REPEAT).groupBy("doc", "copy").agg(F.collect_list(F.struct("kind", "start", "n", "anchor")).alias("asked"))

    def fetch(batches):
        """The texts of stretches to compare, and the single strings of crowded anchors."""
        for batch in slices(batches):
            raw, at = flat(batch.column("text"))
            asked = batch.column("asked")
            row = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            kind, start, n, anchor = (asked.flatten().field(k).to_numpy() for k in range(4))
            doc, copy = batch.column("doc").to_numpy()[row], batch.column("copy").to_numpy()[row]
            begin = at[row] + start
            near = kind == COMPARE
            found = [raw[a:b].tobytes() for a, b in zip(begin[near].tolist(), (begin + n + SPAN - 1)[near].tolist(), strict=True)]
            single = np.repeat(np.flatnonzero(~near), n[~near])
            step = np.arange(len(single)) - np.repeat(np.cumsum(n[~near]) - n[~near], n[~near])
            rows = np.zeros(len(single), STRETCH)
            strings = begin[single] + step
            rows["anchor"] = rows["hash"] = span_hashes(prefix_sums(raw), strings, strings + SPAN)
            rows["doc"], rows["copy"], rows["start"], rows["n"] = doc[single], copy[single], start[single] + step, 1
            packed = _packed(rows, 16 * parts)
            k = len(packed)
            part = pa.concat_arrays([pa.array(anchor[near].view(np.uint64) % np.uint64(16 * parts)).cast(pa.int32()), packed.column("part")])
            pad = lambda x: pa.array(np.concatenate([x[near], np.zeros(k, x.dtype)]))
            yield pa.RecordBatch.from_arrays([part, pad(doc), pad(copy), pad(start), pa.array([*found, *[None] * k], pa.binary()), pa.concat_arrays([pa.nulls(len(found), pa.binary()), packed.column("stretches")])], ["part", "doc", "copy", "start", "bytes", "stretches"])

    def resolve(batches):
        batches = list(batches)
        yield from _compare(x.filter(x.column("bytes").is_valid()).select(["part", "doc", "copy", "start", "bytes"]) for x in batches)
        yield from _settle(x.filter(x.column("stretches").is_valid()) for x in batches)

    fetched = texts.join(asked, ["doc", "copy"]).mapInArrow(lean(fetch), "part int, doc long, copy int, start int, bytes binary, stretches binary")
    more = fetched.repartition(parts, "part").mapInArrow(lean(resolve), FINDINGS)
    spans = settled.union(more).filter(F.col("kind") == REPEAT).groupBy(F.col("doc").alias(OWN[0]), F.col("copy").alias(OWN[1])).agg(F.collect_set(F.struct("start", "n")).alias(OWN[2]))

    def merge(batches):
        for batch in slices(batches):
            found = batch.column(OWN[2])
            row = np.repeat(np.arange(batch.num_rows), found.value_lengths().fill_null(0).to_numpy())
            start, n = (found.flatten().field(k).to_numpy().astype(np.int64) for k in range(2))
            base = np.concatenate([[0], np.cumsum(np.diff(flat(batch.column("text"))[1]) + 1)])  # texts stay apart
            begin = base[row] + start
            order = np.argsort(begin)
            begin, reach = begin[order], np.maximum.accumulate((begin + n + SPAN - 1)[order]) if len(order) else begin
            new = np.ones(len(begin), bool)
            new[1:] = begin[1:] > reach[:-1]
            first, last = begin[new], reach[np.append(new[1:], True)] if len(begin) else begin
            own = np.searchsorted(base, first, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(first - base[own]), pa.array(last - base[own])], ["first", "end"])
            column = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(batch.num_rows + 1)), pa.int32()), spans)
            yield finish(batch.select([x for x in batch.schema.names if x not in OWN]), column)

    keyed = docs.select(*(k.alias(own) for k, own in zip(key, OWN, strict=False)), *docs.columns)
    return keyed.join(spans, list(OWN[:2]), "left").mapInArrow(lean(merge), schema)


def find_repeats(docs: DataFrame, name: str = "repeats") -> DataFrame:
    """The documents with a column `name`: the spans (first byte, and the byte after the last) to remove, in order.

    A null text is empty. A null doc_id comes before all others. Rows with one doc_id and the same text count as
    one document, those with different texts as several. A column of the documents called `name` is replaced.
    """
    docs = docs.drop(name)
    kind = T.ArrayType(T.StructType().add("first", "long").add("end", "long"))
    return _search(docs, lambda batch, spans: batch.append_column(name, spans), T.StructType([*docs.schema, T.StructField(name, kind)]))


def without(text: str | None, spans: list) -> bytes:
    """What is left of a text's bytes."""
    raw, parts, at = (text or "").encode(), [], 0
    for span in spans:
        parts.append(raw[at : span["first"]])
        at = span["end"]
    return b"".join([*parts, raw[at:]])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones have; n_chars, if there, is counted anew.

    Characters that a cut would leave in part go too, and so does a document of which nothing is left.
    """

    def cut(batch, spans):
        texts = [without(text, own).decode("utf-8", "ignore") if own else text for text, own in zip(batch.column("text").to_pylist(), spans.to_pylist(), strict=True)]
        gone = [len(own) > 0 and not text for text, own in zip(texts, spans, strict=True)]
        columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names]
        return pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pc.invert(pa.array(gone, pa.bool_())))

    rest = _search(docs, cut, docs.schema)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document of a folder how much of it repeats earlier text, and a checksum of the rest."""

    def digest(batch, spans):
        size = np.diff(flat(batch.column("text"))[1])
        spans = spans.to_pylist()
        removed = [sum(x["end"] - x["first"] for x in own) for own in spans]
        sums = [hashlib.sha256(without(text, own)).hexdigest() for text, own in zip(batch.column("text").to_pylist(), spans, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(size), pa.array(removed, pa.int64()), pa.array([len(x) for x in spans], pa.int64()), pa.array(sums, pa.string())], schema.names)

    schema = T.StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return _search(read_table(spark, tables, "documents").select("doc_id", "text"), digest, schema)
