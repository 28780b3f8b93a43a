"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are inner products. Most of them are never computed: each vector is cut into segments, of which the mean and
the deviation are stored. Over a segment of w components two vectors' product lies within
w * (mean * mean +- deviation * deviation), so the sums over all segments bound the score from both sides.
Pairs that a few wide segments can't rule out are tried again with narrower ones, and only the rest is scored.

The anchors are a stated part of the rows. They are stored in blocks of about ANCHORS, and each task reads block after block
against its own rows; neither the anchors nor the rows are ever held as a whole. A task passes on its best rows of
each anchor, from which the best of all are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.memory import lean
from shoplake.llm.storage import read_blocks, stored

SEGMENTS = 16  # the narrowest; four of them make one of the next level
ANCHORS = 1000
HELD = 50_000  # rows of a task that meet the anchors at once
CHUNK = 500  # rows scored at once
ROW = "vec_id long, label long, vector array<long>, means array<double>, deviations array<double>"


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each of a vector's SEGMENTS segments."""
    parts = vectors.reshape(len(vectors), SEGMENTS, -1).astype(float)
    return parts.mean(2), parts.std(2)


def wider(means: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of segments four times as wide."""
    shape = (len(means), means.shape[1] // 4, 4)
    squares = (deviations**2 + means**2).reshape(shape).mean(2)
    means = means.reshape(shape).mean(2)
    return means, np.sqrt(np.maximum(squares - means**2, 0))


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]  # from wide to narrow segments

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        ids, labels = (table.column(x).to_numpy() for x in ("vec_id", "label"))
        lists = [table.column(x).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.zeros((0, SEGMENTS)) for x in ("vector", "means", "deviations")]
        levels = [(lists[1], lists[2])]
        while levels[0][0].shape[1] >= 4:
            levels.insert(0, wider(*levels[0]))
        # sums up to 2**53 are exact as floating point numbers, which are multiplied much faster
        exact = lists[0].shape[1] * float(np.abs(lists[0]).max(initial=0)) ** 2 < 2**53
        return cls(ids, labels, lists[0].astype(float) if exact else lists[0], levels)

    def take(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.vectors[rows], [(m[rows], d[rows]) for m, d in self.levels])


def scored(anchors: Vectors, rows: Vectors, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that may matter to an anchor, and their scores with all anchors.

    `possible` tells from the least and the greatest score of each pair whether the pair may matter.
    """
    left = np.arange(len(rows.ids))
    for (means, deviations), (row_means, row_deviations) in zip(anchors.levels, rows.levels, strict=True):
        width = rows.vectors.shape[1] / means.shape[1]
        middle = width * (means @ row_means[left].T)
        reach = width * (deviations @ row_deviations[left].T)
        reach += 1e-9 * (reach + np.abs(middle)) + 0.01  # rounding
        left = left[possible(middle - reach, middle + reach).any(0)]
    return left, anchors.vectors @ rows.vectors[left].T


class Best:
    """The `k` highest scores of each group so far, ties by the smaller id."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, -np.inf)  # what a further score must reach
        self.rows = (np.zeros(0, np.int64),) * 3

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = [np.concatenate([a, b.astype(np.int64)]) for a, b in zip(self.rows, (group, score, ids), strict=True)]
        order = np.lexsort((rows[2], -rows[1], rows[0]))
        group = rows[0][order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.rows = tuple(x[order[rank < self.k]] for x in rows)
        last = rank[rank < self.k] == self.k - 1
        self.least[self.rows[0][last]] = self.rows[1][last]


def nearest(anchors: Vectors, rows: Vectors, k: int) -> Best:
    """For each anchor its best other rows of the same label."""
    best = Best(len(anchors.ids), k)
    for label in np.intersect1d(anchors.labels, rows.labels):
        own, others = np.flatnonzero(anchors.labels == label), rows.take(rows.labels == label)
        some = anchors.take(own)
        for at in range(0, len(others.ids), CHUNK):
            part = others.take(slice(at, at + CHUNK))
            least = best.least[own][:, None]
            left, score = scored(some, part, lambda low, high, least=least: high >= least)
            a, b = np.nonzero((score >= least) & (part.ids[left] != some.ids[:, None]))
            best.add(own[a], score[a, b], part.ids[left[b]])
    return best


def hardest(anchors: Vectors, positive: np.ndarray, rows: Vectors, k: int, percent: tuple[int, int]) -> Best:
    """For each anchor and each column of `positive`, the scores of its positives, the best rows of other labels within `percent` of it.

    The group of an anchor's positive is the anchor's number times the number of columns, plus the column.
    """
    n = positive.shape[1]
    best = Best(positive.size, k)
    for at in range(0, len(rows.ids), CHUNK):
        part = rows.take(slice(at, at + CHUNK))
        least = np.fmax(best.least.reshape(-1, n), percent[0] * positive / 100)  # NaN, where there is no positive, stays and fits nothing
        least[np.isnan(positive)] = np.nan
        most = percent[1] * positive / 100
        fits = lambda low, high, column: (high >= least[:, column, None] - 0.01) & (low <= most[:, column, None] + 0.01)
        left, score = scored(anchors, part, lambda low, high: np.any([fits(low, high, column) for column in range(n)], 0))
        other = part.labels[left] != anchors.labels[:, None]
        for column in range(n):
            a, b = np.nonzero(other & fits(score, score, column))
            own = score[a, b]
            use = (100 * own >= percent[0] * positive[a, column]) & (100 * own <= percent[1] * positive[a, column])
            best.add(a[use] * n + column, own[use], part.ids[left[b[use]]])
    return best


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, HELD):
            kept.append(batch.slice(at, HELD))
            if sum(x.num_rows for x in kept) >= HELD:
                yield Vectors.of(pa.Table.from_batches(kept))
                kept = []
    if kept:
        yield Vectors.of(pa.Table.from_batches(kept))


def prepared(rows: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, label, embedding) as whole numbers with their segments' summaries.

    Rows lacking anything, or with a component that isn't finite, are left out. Of rows with the same vec_id the one with
    the smallest label, then embedding, counts. Vectors shorter than the longest end in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna().filter(finite)
    if not rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    size += -size % SEGMENTS

    def summarize(batches):
        for batch in batches:
            lists = batch.column("vector")
            n = lists.value_lengths().to_numpy()
            vectors = np.zeros((batch.num_rows, size), np.int64)
            vectors[np.arange(size) < n[:, None]] = lists.flatten().to_numpy()
            arrays = [pa.array(x) for x in (vectors.ravel(), *(x.ravel() for x in summaries(vectors)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * (len(x) // max(1, batch.num_rows)), pa.int32()), x) for x in arrays)], ["vec_id", "label", "vector", "means", "deviations"])

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return stored(rows.select("vec_id", "label", whole.alias("vector")).mapInArrow(lean(summarize), ROW), "vectors")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best `positives` rows of the same label, the best `negatives` rows of other labels.

    Components are rounded down to whole numbers of 1 / `scale`, so scores are exact. A negative's score lies within `percent` of the
    positive's. `anchors` is a condition on vec_id. Higher scores come first, then smaller ids; `rank` counts from 1.
    """
    rows = prepared(rows, scale)
    own = rows.filter(anchors)
    blocks = -(-own.count() // ANCHORS) or 1
    files = stored(own.repartition(blocks, "vec_id"), "anchors").inputFiles()

    def near(batches):
        for held in _held(batches):
            for table in read_blocks(files):
                block = Vectors.of(table)
                group, score, ids = nearest(block, held, positives).rows
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.ids[group], ids, score)], ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = rows.mapInArrow(lean(near), "anchor_id long, positive_id long, positive_score long")
    found = stored(found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives), "positives")
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("found"))
    wanted = own.join(scores, "vec_id").withColumn("positives", F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.try_element_at("found", k))).drop("found")
    with_positives = stored(wanted.repartition(blocks, "vec_id"), "anchors").inputFiles()

    def hard(batches):
        for held in _held(batches):
            for table in read_blocks(with_positives):
                block = Vectors.of(table)
                positive = table.column("positives").combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, positives)
                group, score, ids = hardest(block, positive, held, negatives, percent).rows
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.ids[group // positives], (group % positives + 1).astype(np.int32), ids, score)], ["anchor_id", "place", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    mined = rows.mapInArrow(lean(hard), "anchor_id long, place int, negative_id long, negative_score long")
    mined = mined.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return mined.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
