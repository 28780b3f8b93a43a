"""A similarity join of documents on the sets of their word shingles, exact for all sizes.

Two sets with a Jaccard similarity of at least `percent` differ in few shingles: in d at most, given their sizes. So
shingles are dealt by hash into d + 1 segments, and of these at least one is the same in both sets. How many segments
there are depends on the size band of the smaller set; a set is cut for its own band and for the next smaller one.

Equal segments put sets into one bucket, and some buckets are crowded: pages of one template share most segments without
being similar. A set may therefore pass over a segment, if it takes another one more seriously: that one then also
meets segments that differ in a single shingle, its one-deletion neighbours. Each set chooses by the number of sets it would meet.

The result is one class of linked documents for each row, so sets that are already in one class need not meet. Before the choice
above, each bucket's members are compared with one of them, a few times over, which joins copies of one text without looking
at all their pairs. Documents with equal sets stand as one throughout, and all links are confirmed on full sets.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.near_duplicates import components, shingle_sets
from shoplake.llm.storage import stored
from shoplake.llm.textbytes import mixed, slices

SET = ["set_a", "set_b", "n"]
TURNS = 6  # at most, before the rest is settled by the sets' own choice of segments
SKETCH = 8
SKETCHES = [f"sketch_{k}" for k in range(SKETCH)]
FILTER_BITS = 23  # of the filter that tells which segments are asked for


@functools.cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size band its smallest and greatest size, and into how many segments shingles are dealt."""
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    low = [1]
    while low[-1] < 1 << 31:
        low.append(100 * low[-1] // percent + 1)
    low = np.array(low)
    high = 100 * low // percent
    return low, high, most_different(100 * high // percent, high, percent) + 1


def most_different(a, b, percent: int):
    """In how many shingles two similar sets of these sizes may differ."""
    return (100 - percent) * (a + b) // (100 + percent)


@dataclass
class Segments:
    """The segments of some sets under the partition of one band each."""

    keys: np.ndarray  # equal for equal segments
    first: np.ndarray  # of each set, then their number
    bounds: np.ndarray  # of each segment's shingles
    sums: np.ndarray
    salts: np.ndarray
    values: np.ndarray  # of shingles

    def without_one(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of these segments without one shingle, and the segment of each."""
        n = np.diff(self.bounds)[segments]
        of = np.repeat(segments, n)
        at = np.repeat(self.bounds[segments] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return mixed(self.sums[of] - self.values[at] + self.salts[of]), of


def segments(hashes: np.ndarray, first: np.ndarray, band: np.ndarray, percent: int) -> Segments:
    """Sets as ascending hashes, one after the other, cut for the given bands."""
    count = bands(percent)[2][band]
    begin = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(band)), np.diff(first))
    own = begin[owner] + ((hashes >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(own, np.arange(begin[-1] + 1))
    values = mixed(hashes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    sums = total[bounds[1:]] - total[bounds[:-1]]
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], count)
    salts = mixed((np.repeat(band, count) << 32).astype(np.uint64) + place.astype(np.uint64))
    return Segments(mixed(sums + salts), begin, bounds, sums, salts, values)


def sides(hashes: np.ndarray, first: np.ndarray, percent: int):
    """The sets' segments in their own band, then those in the next smaller band, each with the sets it has and their bands.

    Empty sets have none, and only some may have partners in a smaller band.
    """
    low, high, _ = bands(percent)
    n = np.diff(first)
    own = np.searchsorted(low, n, "right") - 1
    for use, band in ((n > 0, own), ((own > 0) & (100 * high[own - 1] >= percent * n), own - 1)):
        which = np.flatnonzero(use)
        yield which, band[which], segments(hashes[np.repeat(use, n)], np.concatenate([[0], np.cumsum(n[which])]), band[which], percent)


def allot(costs: np.ndarray, sizes: np.ndarray, needed: int) -> np.ndarray:
    """What a set asks of each segment: 0 nothing, 1 equal ones, 2 also those with one shingle more or less.

    The sum is at least `needed`, one more than the set may differ from a similar one; so in some segment the two differ
    by less than is asked. `costs` says how many sets a segment would meet.
    """
    asked = np.ones(len(costs), np.int8)
    dear = np.argsort(-costs, kind="stable")
    spare = len(costs) - needed
    asked[dear[:spare]] = 0
    dear, cheap = np.split(dear[spare:], [(len(costs) - spare) // 2])
    more = costs + 2 * sizes + 2  # for the neighbours of a segment, about
    cheap = cheap[np.argsort(more[cheap], kind="stable")][: len(dear)]
    swap = costs[dear] > more[cheap]
    asked[dear[swap]], asked[cheap[swap]] = 0, 2
    return asked


def _sets(batch: pa.RecordBatch, size: int = 500):
    """Some rows at a time, with their `shingles` as flat hashes and the first of each."""
    for k in range(0, batch.num_rows, size):
        part = batch.slice(k, size)
        lists = part.column("shingles")
        yield part, lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def sketches(hashes: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """SKETCH words of 64 bits for each set, each bit the parity of the shingles that fall to it.

    Two sketches differ in no more bits than their sets do in shingles.
    """
    n, width = len(first) - 1, 64 * SKETCH
    bits = np.bincount(np.repeat(np.arange(n), np.diff(first)) * width + (hashes & np.uint64(width - 1)).astype(np.int64), minlength=n * width) & 1
    words = np.packbits(bits.astype(np.uint8)).view(np.int64).reshape(n, SKETCH)
    return {x: words[:, k] for k, x in enumerate(SKETCHES)}


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for k, x in columns.items()})


def _lists(which: np.ndarray, found: Segments, n: int) -> pa.Array:
    """The keys of each of `n` sets, for those that have any."""
    size = np.zeros(n, np.int64)
    size[which] = np.diff(found.first)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(found.keys.view(np.int64)))


def may_be_similar(percent: int) -> str:
    """For sets a and b of different classes; false only for those that can't be similar."""
    differ = " + ".join(f"bit_count(a.{x} ^ b.{x})" for x in SKETCHES)
    return f"a.root <> b.root and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) and {100 + percent} * ({differ}) <= {100 - percent} * (a.n + b.n)"


def pairs_apart(full: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar, of sets (node, shingles) in different classes: all that are, and few others.

    `members` has a row for each set and each of its segments (key, node, n, own, root), wherever several classes share one.
    """
    by_root = members.groupBy("key", "root").agg(F.count("*").alias("same"))
    in_all = by_root.groupBy("key").agg(F.sum("same").alias("all"))
    costs = members.join(by_root, ["key", "root"]).join(in_all, "key").groupBy("node", "root").agg(F.collect_list(F.struct("key", (F.col("all") - F.col("same")).alias("cost"))).alias("costs"))
    sets = full.join(costs, "node")  # similar sets share a segment, so no others are needed

    def ask(batches):
        for batch in batches:
            for part, hashes, first in _sets(batch):
                n, nodes, roots = np.diff(first), part.column("node").to_numpy(), part.column("root").to_numpy()
                sketch = sketches(hashes, first)
                given = [(x.field("key").to_numpy().view(np.uint64), x.field("cost").to_numpy()) for x in (part.column("costs")[k].values for k in range(part.num_rows))]
                for which, band, found in sides(hashes, first, percent):
                    sizes, asked, met = np.diff(found.bounds), np.zeros(len(found.keys), np.int8), np.zeros(len(found.keys), bool)
                    for set_, band_, begin, end in zip(which.tolist(), band.tolist(), found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
                        keys, cost = given[set_]
                        order = np.argsort(keys)
                        at = np.minimum(np.searchsorted(keys, found.keys[begin:end], sorter=order), len(keys) - 1)
                        costs = np.where(keys[order[at]] == found.keys[begin:end], cost[order[at]], 0)
                        smaller = min(int(bands(percent)[1][band_]), int(n[set_]))
                        met[begin:end] = costs > 0
                        asked[begin:end] = allot(costs, sizes[begin:end], int(most_different(n[set_], smaller, percent)) + 1)
                    of = np.repeat(which, np.diff(found.first))
                    more = np.flatnonzero(asked == 2)
                    fewer, segment = found.without_one(more)
                    for kind, keys, row in ((0, found.keys[met & (asked > 0)], of[met & (asked > 0)]), (1, fewer, of[segment]), (2, found.keys[more], of[more])):
                        yield _rows(key=keys, kind=np.full(len(row), kind, np.int32), node=nodes[row], root=roots[row], n=n[row], **{k: x[row] for k, x in sketch.items()})

    schema = "key long, kind int, node long, root long, n long, " + ", ".join(f"{x} long" for x in SKETCHES)
    asked = stored(sets.select("node", "root", "shingles", "costs").mapInArrow(lean(ask), schema), "asked-segments")
    # a bit for each hash of a segment that is asked for; with many of them more rows pass, never fewer
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for row in asked.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = sets.sparkSession.sparkContext.broadcast(bits)

    def answer(batches):
        for batch in batches:
            for part, hashes, first in _sets(batch):
                which, _, found = next(sides(hashes, first, percent))
                nodes, roots, sketch = part.column("node").to_numpy(), part.column("root").to_numpy(), sketches(hashes, first)
                fewer, segment = found.without_one(np.arange(len(found.keys)))
                of = np.repeat(which, np.diff(found.first))
                for kind, keys, row in ((0, found.keys, of), (1, found.keys, of), (2, fewer, of[segment])):
                    place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    use = shared.value[place >> 3] >> (place & 7) & 1 > 0
                    row = row[use]
                    yield _rows(key=keys[use], kind=np.full(len(row), kind, np.int32), node=nodes[row], root=roots[row], n=np.diff(first)[row], **{k: x[row] for k, x in sketch.items()})

    answers = sets.select("node", "root", "shingles").mapInArrow(lean(answer), schema)
    pairs = asked.alias("a").join(answers.alias("b"), ["key", "kind"]).filter("a.n >= b.n").filter(may_be_similar(percent))
    return pairs.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()


def linked_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id for each row: the smallest doc_id that links of at least `percent` reach.

    A text without words has no shingles and no links, one with fewer than `size` words has all of them as one shingle.
    Rows with the same doc_id count as one document where others link to them. A null doc_id is never a component_id; its
    row takes that of documents with equal shingles, or null.
    """

    def sign(batches):
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            names = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)))])[first] for salt in (0, 77)]
            keys = [_lists(which, found, batch.num_rows) for which, _, found in sides(hashes, first, percent)]
            columns = [batch.column("doc_id").cast(pa.int64()), *(pa.array(np.diff(x).view(np.int64)) for x in names), pa.array(np.diff(first)), *keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *SET, "own", "lower"])

    signed = stored(docs.select("doc_id", "text").mapInArrow(lean(sign), "doc_id long, set_a long, set_b long, n long, own array<long>, lower array<long>"), "segments")
    classes = stored(signed.filter("n > 0").groupBy(*SET).agg(F.min("doc_id").alias("doc_id")), "classes")
    # a doc_id that several rows have stands for one of their sets only
    nodes = signed.join(classes.filter("doc_id is not null"), ["doc_id", *SET], "left_semi")
    cells = nodes.select(F.col("doc_id").alias("node"), F.col("n").cast("int"), F.size("own").alias("of_own"), F.posexplode(F.concat("own", "lower")).alias("at", "key"))
    cells = cells.select("key", "node", "n", F.expr("at < of_own").alias("own")).repartition("key")
    met = cells.groupBy("key").agg(F.count("*").alias("members"), F.bool_or("own").alias("some")).filter("some and members > 1").select("key")
    members = stored(cells.join(met, "key"), "segments")

    def sets(batches):
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))), *(pa.array(np.ascontiguousarray(x)) for x in sketches(hashes, first).values())], ["node", "shingles", *SKETCHES])

    wanted = stored(members.select(F.col("node").alias("doc_id")).distinct(), "segments")
    full = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(lean(sets), "node long, shingles array<long>, " + ", ".join(f"{x} long" for x in SKETCHES)), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        tested = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return stored(tested.filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select(*pairs.columns), "links")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    members = members.join(full.drop("shingles"), "node").withColumn("root", F.col("node"))
    for turn in range(TURNS):
        rows = members.repartition("key")
        centre = F.max_by(F.struct("node", "root", "n", *SKETCHES), F.struct(F.xxhash64("node", F.lit(turn)), "node")).alias("centre")
        centres = rows.groupBy("key").agg(centre).select("key", "centre.*")
        pairs = rows.alias("a").join(centres.alias("b"), "key").filter(may_be_similar(percent))
        low, high = (of(F.struct("a.node", "a.root"), F.struct("b.node", "b.root")) for of in (F.least, F.greatest))
        pairs = pairs.select(high.alias("high"), low.alias("low")).distinct().select(F.col("high.node").alias("a"), F.col("low.node").alias("b"), F.col("high.root").alias("root_a"), F.col("low.root").alias("root_b"))
        found = linked(pairs)
        if found.isEmpty():
            break
        links = links.union(found.select("a", "b"))
        # each class joins the first one that it is linked to; all sets with one root are in one class, but not yet the other way round
        joins = found.groupBy(F.greatest("root_a", "root_b").alias("root")).agg(F.min(F.least("root_a", "root_b")).alias("new"))
        joins = joins.join(joins.toDF("new", "newer"), "new", "left").select("root", F.coalesce("newer", "new").alias("new"))
        members = members.join(joins, "root", "left").withColumn("root", F.coalesce("new", "root")).drop("new")
        apart = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
        members = stored(members.join(apart, "key"), "segments")
    if not members.isEmpty():
        links = links.union(linked(pairs_apart(full.select("node", "shingles"), members.drop(*SKETCHES), percent)))
    joined = components(links)
    root = classes.join(joined.toDF("doc_id", "root"), "doc_id", "left").select(*SET, F.coalesce("root", "doc_id").alias("component_id"))
    found = signed.select("doc_id", *SET).join(root, SET, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The class of linked documents of every document of a folder."""
    return linked_documents(read_table(spark, tables, "documents"))
