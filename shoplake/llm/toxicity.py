"""A toxicity score for whole texts, from the fragments of their words.

Each word gives the byte sequences of 3, 4 and 5 bytes in it, its ends marked, and itself. Every such
fragment has an embedding, found by hash; a text is the average of its fragments' embeddings, and
a linear softmax over the average tells toxic texts from clean ones. Embeddings and softmax are
trained together. A misspelt or inflected insult that no training text holds shares most of its
fragments, and so its vector, with known ones.

To score a text only the difference of the two softmax outputs matters, and that is linear in the
embeddings. The trained model is therefore kept as one weight for each fragment.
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
from shoplake.llm.memory import lean, release
from shoplake.llm.textbytes import ASCII_SEPARATORS, gram_hashes, words_table, mixed, prefix_sums, slices, words

SIZES = (3, 4, 5)
BITS = 18  # 2**BITS embeddings
DIMENSIONS = 8
TRAINING_TEXTS = 2000  # of each label at most; the model is fitted on a sample of this size, whatever the table's
LEAST_TEXTS = 10  # a fragment in fewer training texts has no weight
THRESHOLD = 0.7
TABLE = words_table(ASCII_SEPARATORS)


def fragments(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of fragment its bucket at every place, and the text of that place."""
    found = words(texts, TABLE)
    if not len(found.starts):
        return
    size = found.ends - found.starts + 1  # with one mark between words
    ends = np.cumsum(size)
    marked = np.zeros(int(ends[-1]) + 1, np.uint8)
    source = np.repeat(found.starts - ends + size, size) + np.arange(ends[-1])
    marked[1:] = found.data[np.minimum(source, len(found.data) - 1)]
    marked[ends] = 0
    owner = np.repeat(found.text_of(), size)  # of the place after each mark on
    sums = prefix_sums(marked)
    marks = np.concatenate([[0], np.cumsum(marked == 0)])
    for n in SIZES:
        hashes = gram_hashes(sums, n)
        at = np.flatnonzero(marks[n - 1 : n - 1 + len(hashes)] == marks[1 : 1 + len(hashes)])  # no mark but at the ends
        yield (hashes[at] >> np.uint64(64 - BITS)).astype(np.int64), owner[np.minimum(at, len(owner) - 1)]
    yield (mixed(found.hashes) >> np.uint64(64 - BITS)).astype(np.int64), found.text_of()


@dataclass
class Model:
    weights: np.ndarray  # of each bucket: its embedding times the difference of the softmax outputs
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for bucket, text in fragments(texts):
            total += np.bincount(text, self.weights[bucket], len(texts))
            n += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.05, scale: float = 300.0, seed: int = 1) -> Model:
    """Fit embeddings and softmax by Adam on the given texts."""
    bucket, value, first = [], [], [np.zeros(1, np.int64)]
    for k in range(0, len(texts), 32):
        part = texts.slice(k, 32)
        found = list(fragments(part)) or [(np.zeros(0, np.int64),) * 2]
        keys, n = np.unique(np.concatenate([(text << BITS) + b for b, text in found]), return_counts=True)
        row = keys >> BITS
        bucket.append((keys & (1 << BITS) - 1).astype(np.int32))
        value.append((n * scale / np.bincount(row, n, len(part))[row]).astype(np.float32))
        first.append(first[-1][-1] + np.cumsum(np.bincount(row, minlength=len(part))))
    bucket, value, first = np.concatenate(bucket), np.concatenate(value), np.concatenate(first)
    value[np.bincount(bucket, minlength=1 << BITS)[bucket] < LEAST_TEXTS] = 0
    draw = np.random.default_rng(seed)
    state = [draw.normal(0, 0.01, (1 << BITS, DIMENSIONS)).astype(np.float32), draw.normal(0, 1, DIMENSIONS).astype(np.float32), np.zeros(1, np.float32)]
    momentum, squares = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(-(-steps * batch // max(1, len(texts))))])
    for step in range(1, steps + 1):
        own = order[(step - 1) * batch : step * batch]
        n = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        text, b, x = np.repeat(np.arange(len(own)), n), bucket[at], value[at]
        embeddings, output, bias = state
        logit = np.bincount(text, x * (embeddings @ output)[b], len(own)) + bias[0]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[own]) / len(own)
        pull = np.bincount(b, x * error[text], 1 << BITS).astype(np.float32)
        slopes = [np.outer(pull, output), pull @ embeddings, np.array([error.sum()], np.float32)]
        for p, slope, m, v in zip(state, slopes, momentum, squares, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = (state[0] @ state[1] * scale).astype(np.float64)
    weights[np.bincount(bucket, minlength=1 << BITS) < LEAST_TEXTS] = 0
    return Model(weights, float(state[2][0]))


def held_out(doc_id):
    """Documents whose labels are never learnt from, by a checksum of their doc_id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """A model of the labelled documents that aren't held out, or of a sample with about `most` of each label.

    Rows without doc_id, label or text are not learnt from. Without any toxic and clean text every score is 0.5 or less.
    """
    known = labels.select("doc_id", "toxic").dropna().filter(~F.coalesce(held_out("doc_id"), F.lit(True))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    share = F.coalesce(*(F.when(F.col("toxic") == label, F.lit(most / max(n, most))) for label, n in sizes.items()), F.lit(0.0))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").sort("doc_id", "text").select("text", "toxic").toArrow()
    toxic = (sample.column("toxic").to_numpy() > 0).astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(1 << BITS), 0.0 if toxic.sum() else -3.0)
    model = train(sample.column("text").combine_chunks(), toxic)
    release()
    n = sum(sizes.values())
    share = sum(k for label, k in sizes.items() if label > 0) / n
    model.bias += float(np.log(share / (1 - share) * (1 - toxic.mean()) / toxic.mean()))  # as common as in the whole table
    return model


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """The documents with a column of scores from 0 to 1, which replaces one of that name. Null and empty texts get a score too."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each of 2**BITS buckets

    def score(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch.column("text")))], [*batch.schema.names, name])

    return docs.mapInArrow(lean(score), T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document of a folder, by a model of its labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit(docs, read_table(spark, tables, "labels")), "score")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
