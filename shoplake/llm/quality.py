"""Quality rules: counts over a text's words, and documents that stand out from others of their kind.

Fixed limits catch texts that are too short or repeat themselves. The rest is relative: for each
language and source the mean and covariance of some statistics are estimated from the three quarters of
the documents that lie closest together (minimum covariance determinant), so that junk doesn't widen the
norm that it is held against, and documents far from the mean are rejected. The fewer documents a source
has, the more its norm is mixed with that of its language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.llm.storage import stored
from shoplake.llm.textbytes import SPACES, flat, words_table, prefix_sums, slices, span_hashes, window_hashes, words

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
EXACT = words_table(SPACES, lower=False)


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether its text has it more than once, and whether it had it before."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    more, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    more[order], later[order] = same[:-1] | same[1:], same[:-1]
    return more, later


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """COUNTS for each text; null and empty texts have zeros."""
    raw, at = flat(texts)
    found = words(texts, EXACT)
    inside = found.data != 0
    hashes = window_hashes(found.hashes, WINDOW)
    whole = np.flatnonzero(found.left()[: len(hashes)] >= WINDOW)
    more, _ = _repeated(found.text_of()[whole], hashes[whole])
    begins = whole[more]
    total = len(found.starts)
    repeat = np.cumsum(np.bincount(begins, minlength=total + 1) - np.bincount(begins + WINDOW, minlength=total + 1))[:total] > 0
    # lines: spans between newlines and the ends of texts, if a word lies within
    cuts = np.unique(np.concatenate([at, np.flatnonzero(raw == 10), np.flatnonzero(raw == 10) + 1]))
    begin, end = cuts[:-1], cuts[1:]
    seen = np.concatenate([[0], np.cumsum(inside)])
    line = np.flatnonzero(seen[end] > seen[begin])
    owner = np.searchsorted(at, begin[line], "right") - 1
    _, later = _repeated(owner, span_hashes(prefix_sums(raw), begin[line], end[line]))
    return [
        np.diff(found.first),
        _per_text(inside & (raw & 0xC0 != 0x80), at),
        _per_text(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)), at),
        np.bincount(owner[later], minlength=len(texts)),
        _per_text(repeat, found.first),
        _per_text((raw >= 65) & (raw <= 90), at),
        _per_text((raw > 32) & (raw < 127) & ~((raw | 32) >= 97) | (raw > 122) & (raw < 127), at),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and COUNTS of each row's whole text. A null text counts as empty."""

    def count(batches):
        for batch in slices(batches):
            columns = [pa.array(x, pa.int64()) for x in count_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), *columns], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{x} long" for x in COUNTS))


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of them in 8-word windows that the text has twice or more."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


#: What documents are compared by, each with the least spread that it is taken to have. Roots and logarithms
#: make the usual range even; a share that is zero in nearly all documents would otherwise have no spread at all.
STATISTICS = {
    "word_length": ("word_chars / greatest(n_words, 1)", 0.35),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.1),
    "marks": ("sqrt(n_marks / greatest(n_words, 1))", 0.08),
    "capitals": ("sqrt(n_upper / greatest(word_chars, 1))", 0.06),
    "repeated_lines": ("log1p(n_dup_lines)", 0.5),
    "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
}
NAMES = list(STATISTICS)
FLOOR = np.diag([spread**2 for _, spread in STATISTICS.values()])
EVEN_GROUP = 200  # documents with which a source's own estimate weighs as much as its language's
BROADCAST_GROUPS = 50_000  # so many groups' norms are sent to all tasks, 400 bytes each; more are joined by a shuffle
SHARE = 0.75  # of a group's documents that mean and covariance are taken from
TURNS = 4
BINS = 80  # of distances, eight for each doubling
CUTOFF = 50.0  # squared distance beyond which a document is rejected; six normal statistics exceed it once in 10**8


def _distance(centre: str, factor: str) -> Column:
    """Squared Mahalanobis distance, from the mean and the inverse root of the covariance, row by row."""
    p = len(NAMES)
    apart = [F.col(name) - F.element_at(centre, k + 1) for k, name in enumerate(NAMES)]
    turned = [sum((apart[k] * F.element_at(factor, row * p + k + 1) for k in range(row + 1)), F.lit(0.0)) for row in range(p)]
    return sum((x * x for x in turned), F.lit(0.0))


ESTIMATE = "grouped string, start int, n long, centre array<double>, covariance array<double>, factor array<double>, size double"


def _factor(covariance: np.ndarray) -> np.ndarray:
    # the nearest three quarters vary less than all do: about half as much for six normal statistics
    return np.linalg.inv(np.linalg.cholesky(2 * covariance + FLOOR))


def _estimate(bins: pd.DataFrame) -> pd.DataFrame:
    """An ESTIMATE row of a group from the sums of its nearest bins; at most BINS rows come in. `size` grows with the determinant."""
    bins = bins.sort_values("bin")
    inner = bins[bins.n.cumsum().shift(fill_value=0) < SHARE * bins.n.sum()]
    n = inner.n.sum()
    mean = np.array([inner[f"s{k}"].sum() / n for k in range(len(NAMES))])
    covariance = np.empty((len(NAMES),) * 2)
    for a in range(len(NAMES)):
        for b in range(a + 1):
            covariance[a, b] = covariance[b, a] = inner[f"s{b}_{a}"].sum() / n - mean[a] * mean[b]
    factor = _factor(covariance)
    same = {x: bins[x].iloc[:1].tolist() for x in ("grouped", "start")}
    return pd.DataFrame(same | {
        "n": [bins.n.sum()], "centre": [mean.tolist()], "covariance": [covariance.ravel().tolist()], "factor": [factor.ravel().tolist()], "size": [-np.log(np.diag(factor)).sum()],
    })


def _mixed(batches):
    """Norms of sources, each mixed with its language's by the number of its documents."""
    for batch in batches:
        factors, centres = [], []
        for x in batch.itertuples():
            own = x.n / (x.n + EVEN_GROUP)
            apart = np.asarray(x.centre) - x.wide_centre
            covariance = own * np.asarray(x.covariance) + (1 - own) * np.asarray(x.wide_covariance) + own * (1 - own) * np.outer(apart, apart).ravel()
            centres.append((x.wide_centre + own * apart).tolist())
            factors.append(_factor(covariance.reshape(len(NAMES), -1)).ravel().tolist())
        yield pd.DataFrame({"kind": batch.kind, "centre": centres, "factor": factors})


def _to_all(groups: DataFrame) -> DataFrame:
    """A row for each group, sent to all tasks if there aren't too many, so that a large source isn't one task's."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def _starts(rows: DataFrame) -> DataFrame:
    """For each group three centres and spreads to start from: medians with the least spreads, medians with quartiles, and plain means."""
    least = np.sqrt(np.diag(FLOOR))
    middle = F.array(*(F.percentile_approx(x, 0.5, 1000) for x in NAMES))
    quartiles = [F.percentile_approx(x, [0.25, 0.75], 1000) for x in NAMES]
    spreads = [
        [F.lit(float(x)) for x in least],
        [F.greatest((q[1] - q[0]) / 1.35, F.lit(float(x))) for q, x in zip(quartiles, least, strict=True)],
        [F.greatest(F.stddev_pop(name), F.lit(float(x))) for name, x in zip(NAMES, least, strict=True)],
    ]
    centres = [middle, middle, F.array(*map(F.avg, NAMES))]
    diagonal = lambda own: F.array(*(1 / own[k] if k == j else F.lit(0.0) for k in range(len(own)) for j in range(len(own))))
    starts = [F.struct(F.lit(k).alias("start"), centre.alias("centre"), diagonal(own).alias("factor")) for k, (centre, own) in enumerate(zip(centres, spreads, strict=True))]
    return rows.groupBy("grouped").agg(F.array(*starts).alias("starts")).select("grouped", F.inline("starts"))


def norms(rows: DataFrame) -> DataFrame:
    """The robust norm of each language and source (`kind`): centre, and the inverse root of the covariance."""
    p = range(len(NAMES))
    sums = [F.count("*").alias("n"), *(F.sum(NAMES[k]).alias(f"s{k}") for k in p), *(F.sum(F.col(NAMES[a]) * F.col(NAMES[b])).alias(f"s{a}_{b}") for b in p for a in range(b + 1))]
    # a language's name has no \0, which every kind has, so both can be groups side by side
    rows = rows.select(F.explode(F.array("kind", F.substring_index("kind", "\0", 1))).alias("grouped"), *NAMES)
    norm = stored(_starts(rows), "norms")
    for _ in range(TURNS):
        near = rows.join(_to_all(norm), "grouped").withColumn("distance", _distance("centre", "factor"))
        binned = near.withColumn("bin", F.least(F.greatest(F.floor(8 * F.log2(F.col("distance") + 0.01)) + 20, F.lit(0)), F.lit(BINS - 1)))
        norm = stored(binned.groupBy("grouped", "start", "bin").agg(*sums).groupBy("grouped", "start").applyInPandas(_estimate, ESTIMATE), "norms")
    best = norm.groupBy("grouped").agg(F.min_by(F.struct("n", "centre", "covariance"), F.struct("size", "start")).alias("x")).select("grouped", "x.*")
    wide = best.select(F.col("grouped").alias("lang"), F.col("centre").alias("wide_centre"), F.col("covariance").alias("wide_covariance"))
    sources = best.where(F.contains("grouped", F.lit("\0"))).withColumnRenamed("grouped", "kind").withColumn("lang", F.substring_index("kind", "\0", 1))
    return stored(sources.join(wide, "lang").mapInPandas(_mixed, "kind string, centre array<double>, factor array<double>"), "norms")


def outliers(counts: DataFrame) -> DataFrame:
    """The rows of `text_counts` with `distance`, the squared distance from the norm of their language and source.

    A null language or source counts as an empty one. Rows that fail the fixed limits don't shape the norm; where a language
    and source has no others, there is no norm and the distance is null.
    """
    plain = lambda x: F.translate(F.coalesce(x, F.lit("")), "\0", " ")
    kind = F.concat_ws("\0", plain("lang"), plain("source"))
    rows = stored(counts.withColumns({name: F.expr(f"double({rule})") for name, (rule, _) in STATISTICS.items()} | {"kind": kind}), "statistics")
    norm = norms(rows.filter(~base_failed()))
    return rows.join(_to_all(norm), "kind", "left").withColumn("distance", _distance("centre", "factor")).drop("centre", "factor", "kind")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The counts of every document of a folder, and whether it passes both the fixed limits and its peers' norm."""
    rated = outliers(text_counts(read_table(spark, tables, "documents")))
    kept = ~base_failed() & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return rated.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"), kept.alias("kept"), "distance")
