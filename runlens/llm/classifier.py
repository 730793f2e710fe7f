"""A quality classifier: gradient-boosted trees over statistics of the texts.

The statistics of every document are counted in Spark. The trees are grown on a bounded number
of labelled rows, on histograms: each statistic falls into a few bins, and a split is chosen
from the sums of the gradients in them. A grown model is a few arrays, and a batch of documents
walks all trees at once, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.quality import COUNTS, text_stats
from runlens.llm.storage import stored

TRAINING_ROWS = 50_000  # labelled rows the trees are grown on, at most


def features(stats: pa.StructArray) -> np.ndarray:
    """The counts of ``text_stats`` as shares, one row per text."""
    c = {name: stats.field(name).to_numpy().astype(np.float64) for name in COUNTS}
    words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, words / lines, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_upper"] / np.maximum(c["n_letters"], 1), c["n_letters"] / chars,
        c["n_digits"] / chars, c["n_ends"] / lines, c["n_common"] / words, c["n_doubled"] / words,
    ])


@dataclass(frozen=True)
class Trees:
    """Complete binary trees. The children of node k are 2k + 1 and 2k + 2; a row goes to the
    second one if its ``feature`` is above ``threshold``. ``value`` holds the leaves."""

    depth: int
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        tree = np.arange(len(self.feature))
        total = np.empty(len(x))
        for i in range(0, len(x), 1 << 13):
            part = x[i : i + (1 << 13)]
            row = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(tree)), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (part[row, self.feature[tree, node]] > self.threshold[tree, node])
            total[i : i + len(part)] = self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-(self.base + total)))


def grow(
    x: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
    smooth: float = 1.0, least: float = 2.0,
) -> Trees:
    """Trees that tell label 1 from label 0, each fitted to what the ones before it got wrong.

    ``smooth`` pulls small leaves to zero and ``least`` is the weight that a child needs. Without
    rows of both labels the score is the same for all texts: the share of label 1, smoothed.
    """
    rows, n_features = x.shape
    inner = 2**depth - 1
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if rows else np.zeros((n_features, bins - 1))
    binned = np.column_stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)]) if rows else np.empty((0, n_features), int)
    share = (label.sum() + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    out = Trees(depth, base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not 0 < label.sum() < rows:
        return out
    score = np.full(rows, base)
    cell = binned + bins * np.arange(n_features)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = label - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (n_features * bins) + cell).ravel()
            shape = (n_nodes, n_features, bins)
            g, h = (np.bincount(place, np.repeat(v, n_features), np.prod(shape)).reshape(shape).cumsum(2)
                    for v in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(h < least) | (all_h - h < least)] = 0
            gain = gain[:, :, :-1].reshape(n_nodes, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(n_nodes), best] > 1e-9
            feature, edge = np.divmod(best, bins - 1)
            ids = first + np.arange(n_nodes)
            out.feature[t, ids] = feature
            out.threshold[t, ids] = np.where(useful, edges[feature, edge], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(rows), feature[own]] > out.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        out.value[t] = rate * g / (h + smooth)
        score += out.value[t, leaf]
    return out


def is_held_out(doc_id: Column | str) -> Column:
    """A quarter of the documents, by a checksum of their id, that no label is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(stats: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_ROWS) -> Trees:
    """Trees for a 0/1 column of ``labels``, from the counted documents that are not held out.

    Beyond ``most`` labelled rows, those with the smallest hash of their id are used.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out("doc_id")).select("doc_id", F.col(label).alias("label"))
    rows = stats.join(known, "doc_id").select("doc_id", "stats", "label")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).toArrow().combine_chunks()
    found = rows["stats"].combine_chunks()
    found = found.chunk(0) if isinstance(found, pa.ChunkedArray) and found.num_chunks else found
    if not len(rows):
        return grow(np.empty((0, 12)), np.empty(0))
    return grow(features(found), rows["label"].to_numpy().astype(np.float64))


def score(stats: Column | str, model: Trees) -> Column:
    """Probability that a text with these counts has label 1."""

    @F.arrow_udf(T.DoubleType())
    def scored(counts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(counts)), pa.float64())

    return scored(stats)


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.7) -> DataFrame:
    """doc_id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every document.

    Only the text decides a score. NULL counts as an empty text, and empty texts are scored like
    others. Repeated rows are kept, a row without an id is never learnt from, and an empty table
    gives an empty one. Without labels every text gets the same score.
    """
    stats = stored(docs.select("doc_id", text_stats("text").alias("stats")), "text-stats")
    scored = stats.select("doc_id", is_held_out("doc_id").alias("held_out"), score("stats", learn(stats, labels, label)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
