"""Near-duplicate documents: groups linked by a Jaccard similarity of their word shingles.

Each document's shingles are hashed once, and the smallest hash in each of BANDS * ROWS bins forms
its signature. Empty bins copy another bin, the same one in every document that has it, so short texts
are compared as well as long ones (optimal densification). Documents that agree on all bins of
a band share a bucket: with the defaults, of pairs with a similarity of 0.8 one in 7,000 shares none.

A bucket doesn't give all its pairs but a star: its central document against each other one. Links are
confirmed on the full shingle sets. Further stars, around other centres, then test the documents that
are still apart, until a turn joins nothing more. Buckets whose documents are in several groups by then
are settled by their rarest shingles, of which similar documents always have one in common; so pages of
one template are told apart without comparing each with all. Documents with equal sets stand as one throughout.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.llm.memory import lean
from shoplake.llm.storage import stored
from shoplake.llm.textbytes import SPACES, mixed, slices, window_hashes, words, words_table

BANDS, ROWS = 48, 8
BINS = BANDS * ROWS
PROBES = 16
BROADCAST_IDS = 2_000_000  # up to so many candidates are sent to all tasks; more are joined by a shuffle
TABLE = words_table(SPACES)
SET = ["set_a", "set_b", "n_shingles"]
KIND_BITS = 20  # shingles are counted in 2**KIND_BITS kinds, to tell rare from common ones


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer than `size` words has its whole sequence as its only shingle.
    """
    found = words(texts, TABLE)
    count = np.diff(found.first)
    left = found.left()
    hashes = np.zeros(len(left), np.uint64)
    use = left >= size
    whole = window_hashes(found.hashes, size)
    hashes[: len(whole)] = whole
    for n in range(1, size):  # short texts
        start = found.first[:-1][count == n]
        if len(start):
            hashes[start] = window_hashes(found.hashes, n)[start]
            use[start] = True
    owner, hashes = found.text_of()[use], hashes[use]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@functools.cache
def _donors() -> tuple[np.ndarray, np.ndarray]:
    """For each bin the order in which it tries the others, and each other's place in that order."""
    order = np.argsort(np.random.default_rng(3).random((BINS, BINS)), axis=1)
    return order.T.copy(), np.argsort(order, axis=1).astype(np.uint16)


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of BANDS keys for each set; sets must not be empty."""
    n = len(first) - 1
    order, place = _donors()
    row = np.repeat(np.arange(n), np.diff(first))
    cell = row * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    lowest = np.ones(len(cell), bool)
    lowest[1:] = cell[1:] != cell[:-1]  # hashes ascend, and so do their bins
    full = np.zeros(n * BINS, bool)
    full[cell[lowest]] = True
    values = np.zeros(n * BINS, np.uint64)
    values[cell[lowest]] = hashes[lowest]
    empty = np.flatnonzero(~full)
    for probe in range(PROBES):
        donor = empty // BINS * BINS + order[probe][empty % BINS]
        given = full[donor]
        values[empty[given]] = values[donor[given]]
        empty = empty[~given]
    bounds = np.searchsorted(empty, np.arange(n + 1) * BINS)
    for k in np.flatnonzero(np.diff(bounds)):  # sets with few shingles: the same choice, without trying each bin
        own = np.flatnonzero(full[k * BINS : (k + 1) * BINS])
        rest = empty[bounds[k] : bounds[k + 1]]
        values[rest] = values[k * BINS + own[place[rest % BINS][:, own].argmin(1)]]
    return window_keys(values.reshape(n, BANDS, ROWS))


def window_keys(values: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2]).copy()
    for k in range(values.shape[2]):
        keys = mixed(keys + values[:, :, k])
    return keys


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, a 128-bit name for the set of shingles, its size, and the keys of its bands."""

    def sign(batches):
        for batch in slices(batches):
            for k in range(0, batch.num_rows, 2000):  # a signature may be longer than its text
                part = batch.slice(k, 2000)
                hashes, first = shingle_sets(part.column("text"), size)
                n = np.diff(first)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)))])[first] for salt in (0, 77)]
                some = n > 0
                keys = band_keys(hashes, np.append(first[:-1][some], len(hashes)))
                ends = np.concatenate([[0], np.cumsum(some * BANDS)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *(pa.array(np.diff(x).view(np.int64)) for x in sums), pa.array(n, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))], ["doc_id", *SET, "bands"])

    return docs.select("doc_id", "text").mapInArrow(lean(sign), "doc_id long, set_a long, set_b long, n_shingles long, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) a row (a, b) for each node that isn't its component's smallest: that one is b.

    In each turn all neighbours of a node are linked to the smallest of them instead, first the larger ones,
    then the smaller; the number of turns grows with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        smaller = stored(joined.select("a", F.col("low").alias("b")).union(joined.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        state = [x.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first() for x in (links, smaller)]
        links = smaller
        if state[0] == state[1]:
            return links


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of sets (node, root, shingles), with their place from the rarest on; those that one set alone has are left out.

    Two sets with a similarity of at least `percent` have their rarest common shingle among these.
    """
    kind = F.shiftrightunsigned("shingle", 64 - KIND_BITS).alias("kind")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(kind).agg(F.count("*").alias("n")).filter("n > 1").toArrow()
    often = np.ones(1 << KIND_BITS, np.int64)
    often[counted.column("kind").to_numpy()] = counted.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def pick(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                hashes = part.column("shingles").flatten().to_numpy()
                n = part.column("shingles").value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(n)), n)
                count = shared.value[hashes.view(np.uint64) >> np.uint64(64 - KIND_BITS)]
                order = np.lexsort((hashes, count, owner))
                place = np.arange(len(order)) - np.repeat(np.cumsum(n) - n, n)
                use = (100 * place <= (100 - percent) * n[owner]) & (count[order] > 1)
                own = pa.array(owner[use])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[order[use]]), pa.array(place[use]), part.column("node").take(own), part.column("root").take(own), pa.array(n[owner[use]].astype(np.int64))], ["shingle", "place", "node", "root", "n"])

    return sets.select("node", "root", "shingles").mapInArrow(lean(pick), "shingle long, place long, node long, root long, n long")


def pairs_apart(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets (node, root, shingles) with different roots: all that are similar by `percent`, and few others.

    A similar pair's rarest common shingle has so many behind it in both sets that the similarity can be reached,
    which in the shorter set leaves only half as many places for it.
    """
    rare = stored(_rare_shingles(sets, percent), "rare-shingles")
    # sets of a shingle's most frequent root needn't meet each other, however many they are
    roots = rare.groupBy("shingle").agg(F.mode("root").alias("main"), F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rare = stored(rare.join(roots.select("shingle", "main"), "shingle").withColumn("other", F.col("root") != F.col("main")).drop("main"), "rare-shingles")
    longer = rare.toDF("shingle", "place_a", "a", "root_a", "n_a", "other_a")
    shorter = rare.filter(f"{100 + percent} * place <= {100 - percent} * n").toDF("shingle", "place_b", "b", "root_b", "n_b", "other_b")
    similar = f"root_a <> root_b and (n_a > n_b or n_a = n_b and a > b) and 100 * n_b >= {percent} * n_a and {100 + percent} * least(n_a - place_a, n_b - place_b) >= {percent} * (n_a + n_b)"
    met = longer.filter("other_a").join(shorter, "shingle").filter(similar).select("a", "b")
    return met.union(longer.filter("not other_a").join(shorter.filter("other_b"), "shingle").filter(similar).select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id for each row: the smallest doc_id that links of at least `percent` reach.

    A text without words has no shingles and no links. Rows with the same doc_id count as one document where
    others link to them. A null doc_id is never a component_id; its row takes that of documents with equal shingles, or null.
    """
    signed = stored(docs.transform(signatures, size), "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy(*SET).agg(F.min("doc_id").alias("node")), "classes")
    members = signed.join(classes.filter("node is not null").withColumnRenamed("node", "doc_id"), ["doc_id", *SET], "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(shared, "band"), "buckets")
    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = stored(members.join(weight, "node"), "buckets")

    nodes = weight.select(F.col("node").alias("doc_id"))
    wanted = F.broadcast(nodes) if weight.count() <= BROADCAST_IDS else nodes

    def sets(batches):
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))], ["node", "shingles"])

    full = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(lean(sets), "node long, shingles array<long>"), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        tested = pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return stored(tested.filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "links")

    members = members.withColumn("root", F.col("node"))
    joined, turn = None, 0
    while True:
        # the centre: first what shares most buckets, as an original does with all its copies, then any other
        rank = F.struct("weight", "node") if turn == 0 else F.struct(F.xxhash64("node", F.lit(turn)), "node")
        stars = members.groupBy("band").agg(F.max_by(F.struct("node", "root", "n_shingles"), rank).alias("centre"))
        pairs = members.join(stars, "band").filter("root <> centre.root and 100 * least(n_shingles, centre.n_shingles) >= %d * greatest(n_shingles, centre.n_shingles)" % percent)
        links = linked(pairs.select(F.greatest("node", "centre.node").alias("a"), F.least("node", "centre.node").alias("b")).distinct())
        if links.isEmpty() and turn:
            break
        joined = components(links if joined is None else links.union(joined))
        # go on with the buckets that hold several groups; two documents have been compared by now
        members = members.drop("root").join(joined.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        unsettled = members.filter("n > 2").groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
        members = stored(members.join(unsettled, "band", "left_semi"), "buckets")
        turn += 1
    apart = members.select("node", "root").distinct()
    if not apart.isEmpty():
        joined = components(joined.union(linked(pairs_apart(full.join(apart, "node"), percent))))
    root = classes.join(joined.toDF("node", "root"), "node", "left").select(*SET, F.coalesce("root", "node").alias("component_id"))
    return signed.join(root, SET, "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest doc_id of each group; rows without a doc_id stay, of wholly equal ones one stays."""
    groups = near_duplicates(docs, size, percent)
    left = docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return left.dropDuplicates(["doc_id", "text"]) if repeated_ids else left


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document of a folder, and whether the document stands for it."""
    return near_duplicates(read_table(spark, tables, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
