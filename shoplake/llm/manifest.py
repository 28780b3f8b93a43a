"""A Merkle manifest of a dataset: one root that fixes every row, and short proofs for single rows.

Each row is a leaf, the SHA-256 of its columns. The leaves of a source, in order of their doc_id, form
a tree in which every three neighbours have one parent; the roots of the sources form such a tree again.
A copy of the dataset is checked row by row against the root, with nothing but each row's siblings.

No task sees a whole tree. It is built in blocks: aligned subtrees of up to LEAVES leaves, whose roots are the
leaves of the next layer of blocks, until one is left. A block stores its digests in van Emde Boas order: the tree is cut at
half its height, the upper part stands before the lower ones, and each part is laid out in the same
way. The digests on a path from leaf to root so lie in few stretches, whatever the size of a cache line or page.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.memory import lean
from shoplake.llm.storage import stored

ARITY = 3
HEIGHT = 5  # levels of a block below its root
LEAVES = ARITY**HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS_ONLY = str.maketrans("", "", "|,")
BLOCK = "group string, total long, block long, height int, nodes binary, root string"


def place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes `index` of a depth stand in a complete tree of `levels` levels in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return place(upper, depth, index)
    width = ARITY ** (depth - upper)
    return n_nodes(upper) + index // width * n_nodes(levels - upper) + place(levels - upper, depth - upper, index % width)


def n_nodes(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


@functools.cache
def places(height: int) -> list[np.ndarray]:
    """The places of each level's nodes, from the leaves up to the root."""
    return [place(height + 1, depth, np.arange(ARITY**depth)) for depth in range(height, -1, -1)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def write_block(leaves: list[str], height: int) -> tuple[bytes, str]:
    """The block over some leaves and its root; the last parent of a level may have fewer than three children."""
    nodes = np.zeros((n_nodes(height + 1), 32), np.uint8)
    level = leaves
    for at in places(height):
        nodes[at[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        root = level[0]
        level = [digest("".join(level[k : k + ARITY])) for k in range(0, len(level), ARITY)]
    return nodes.tobytes(), root


def read_paths(nodes: bytes, height: int, n: int, above: str) -> list[str]:
    """For each of a block's `n` leaves its siblings up to the root of all: `left|right` for each level, comma-joined.

    `above` is what follows the block's own root.
    """
    nodes = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    sizes = [n]
    for _ in range(height):
        sizes.append(-(-sizes[-1] // ARITY))
    paths = [above]
    for size, at in zip(sizes[-2::-1], places(height)[-2::-1], strict=True):
        text = nodes[at[:size]].tobytes().hex()
        level = []
        for k in range(size):
            first, end = k // ARITY * ARITY, min(size, k // ARITY * ARITY + ARITY)
            level.append(f"{text[64 * first : 64 * k]}|{text[64 * k + 64 : 64 * end]},{paths[k // ARITY]}")
        paths = level
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and its siblings give."""
    for level in path.split(",")[:-1]:
        left, right = level.split("|")
        leaf = digest(left + leaf + right)
    return leaf


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row's columns: for each its bytes in UTF-8, counted first, or `-` if it is null."""
    texts = [F.col(f"`{x}`").cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def _group(source: str) -> Column:
    """A name for each source that is never null, and sorts as the source does, null first."""
    return F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows (group, key, digest) with `pos`, their place in the group by key and digest, and the group's `total`.

    Rows are sorted in ranges, and a group's earlier ranges are counted; so no task gets a whole group.
    """
    rows = stored(rows.repartitionByRange("group", "key").sortWithinPartitions("group", "key", "digest").withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    ranges = rows.groupBy("group", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("group")).alias("total"))
    return rows.withColumn("part", part).join(ranges, ["group", "part"]).select("group", "key", "digest", (F.col("at") + F.col("shift")).alias("pos"), "total")


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """Layers of blocks over nodes (group, pos, total, digest), the lowest first."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch.column("total").to_pylist()
            heights = [next(h for h in range(HEIGHT + 1) if ARITY**h >= min(n, LEAVES)) for n in totals]
            built = [write_block(own.as_py(), height) for own, height in zip(batch.column("digests"), heights, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(heights, pa.int32()), pa.array([x[0] for x in built], pa.binary()), pa.array([x[1] for x in built], pa.string())], ["group", "total", "block", "height", "nodes", "root"])

    layers = []
    while not layers or not nodes.isEmpty():
        own = nodes.groupBy("group", "total", F.expr(f"pos div {LEAVES}").alias("block")).agg(F.sort_array(F.collect_list(F.struct("pos", "digest"))).alias("own"))
        layers.append(stored(own.select("group", "total", "block", F.col("own.digest").alias("digests")).mapInArrow(lean(build), BLOCK), "manifest"))
        nodes = layers[-1].filter(f"total > {LEAVES}").select("group", F.col("block").alias("pos"), F.ceil(F.col("total") / LEAVES).alias("total"), F.col("root").alias("digest"))
    return layers


def _row_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _paths(row: dict) -> list[str]:
    return read_paths(row["nodes"], row["height"], min(LEAVES, row["total"] - row["block"] * LEAVES), row["above"])


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of all leaves of some blocks."""
    for row in _row_by_row(batches):
        paths = _paths(row)
        first = row["block"] * LEAVES
        yield pa.RecordBatch.from_pydict({"group": pa.array([row["group"]] * len(paths)), "block": pa.array(range(first, first + len(paths)), pa.int64()), "above": pa.array(paths)})


def _with_siblings(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with `above`, the siblings from their own root up. Those of a group's root are given."""
    known = None
    for layer in reversed(layers):
        rows = layer.filter(f"total <= {LEAVES}").join(above, "group")
        if known is not None:
            rows = rows.unionByName(layer.filter(f"total > {LEAVES}").join(known, ["group", "block"]))
        if layer is not layers[0]:
            known = stored(rows.mapInArrow(lean(_descend), "group string, block long, above string"), "siblings")
    return rows


@dataclass
class Manifest:
    """A dataset's digests; `root` is null for a dataset without rows."""

    leaves: DataFrame  # group, key, digest, pos, total
    blocks: DataFrame  # the lowest ones, each with its siblings up to the root
    sources: DataFrame  # group, subroot
    root: str | None


def write_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, source: str = "source", key: str = "doc_id") -> Manifest:
    """The manifest of a dataset. Rows without a key come first in their source, those without a source before all sources.

    Rows with the same key stand in order of their digests.
    """
    leaves = stored(_numbered(stored(docs.select(_group(source).alias("group"), F.col(key).alias("key"), leaf_digest(columns).alias("digest")), "leaves")), "leaves")
    layers = _blocks(leaves)
    tops = [x.filter(f"total <= {LEAVES}").select("group", "root") for x in layers]
    sources = stored(functools.reduce(DataFrame.union, tops).withColumnRenamed("root", "subroot"), "sources")
    named = stored(_numbered(sources.select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("subroot").alias("digest"))), "sources")
    upper = _blocks(named)
    top = upper[-1].first()
    nothing = upper[-1].select("group", F.lit("").alias("above")).distinct()
    siblings = _with_siblings(upper, nothing).mapInArrow(lean(_descend), "none string, pos long, above string")
    above = stored(named.join(siblings, "pos").select(F.col("key").alias("group"), "above"), "siblings")
    return Manifest(leaves, _with_siblings(layers, above), sources, top.root if top else None)


def check_copy(manifest: Manifest, copy: DataFrame, columns: tuple[str, ...] = COLUMNS, source: str = "source", key: str = "doc_id") -> DataFrame:
    """For every row of the manifest: key, source's `subroot`, `leaf`, `proof_sha256`, `folded_root` and `verified`.

    A row is verified if the copy's row of that source and key gives the root when folded with the siblings
    in the manifest, whose checksum is proof_sha256. A row that the copy lacks has a null folded_root. Of rows with equal source
    and key any may match. Rows that only the copy has are left out.
    """
    received = copy.select(_group(source).alias("group"), F.col(key).alias("key"), leaf_digest(columns).alias("copy"))
    received = received.groupBy("group", "key").agg(F.collect_set("copy").alias("copies"))
    same = (F.col("l.group") == F.col("r.group")) & F.col("l.key").eqNullSafe(F.col("r.key"))
    found = F.when(F.array_contains("copies", F.col("digest")), F.col("digest")).otherwise(F.array_min("copies"))
    rows = manifest.leaves.alias("l").join(received.alias("r"), same, "left").select("l.group", "l.key", "digest", "pos", found.alias("copy"))
    rows = rows.groupBy("group", F.expr(f"pos div {LEAVES}").alias("block")).agg(F.sort_array(F.collect_list(F.struct("pos", "key", "digest", "copy"))).alias("rows"))
    kind = dict(manifest.leaves.dtypes)["key"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.schema.field("rows").type.value_type.field("key").type
            for row in _row_by_row([batch]):
                paths, own = _paths(row), row["rows"]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([x["key"] for x in own], keys),
                    "leaf": pa.array([x["digest"] for x in own]),
                    "subroot": pa.array([row["subroot"]] * len(own)),
                    "proof_sha256": pa.array([digest(x.translate(SIBLINGS_ONLY)) for x in paths]),
                    "folded_root": pa.array([x["copy"] and fold(x["copy"], path) for x, path in zip(own, paths, strict=True)], pa.string()),
                })

    blocks = manifest.blocks.drop("root").join(manifest.sources, "group").join(rows, ["group", "block"])
    checked = blocks.mapInArrow(lean(check), f"key {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.withColumnRenamed("key", key).withColumn("root", F.lit(manifest.root)).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
