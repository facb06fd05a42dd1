"""Document quality scored by gradient-boosted trees over text statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, so
a batch of documents walks down all of them with array operations.  Null and
empty texts have all-zero statistics and get the score those earn.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.texts import is_fold, labelled_sample, map_texts
from tagpulse.llm.words import split_words, text_bytes, windows

#: Most labelled documents used for training.
SAMPLE = 40_000
TREES, DEPTH, BINS, RATE = 60, 4, 32, 0.15


def _bytes(*parts: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(b"".join(parts))] = True
    return table


#: Kinds of bytes whose share of a text is a statistic.
KINDS = {
    "upper": _bytes(bytes(range(65, 91))), "digit": _bytes(b"0123456789"), "symbol": _bytes(b"#*$%&<>{}[]=+~^\\"),
    "bar": _bytes(b"|"), "exclamation": _bytes(b"!?"), "stop": _bytes(b".,;:"), "line": _bytes(b"\n"),
    "high": _bytes(bytes(range(128, 256))),
}
STATISTICS = (*KINDS, "length", "words", "word_length", "distinct_words", "distinct_windows")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each whole text."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for (row, data, offsets), words in zip(text_bytes(texts), split_words(texts)):
        own = out[row:row + len(offsets) - 1]
        size = np.maximum(np.diff(offsets), 1)
        for i, kind in enumerate(KINDS.values()):
            at = np.flatnonzero(kind[data])
            own[:, i] = np.diff(np.searchsorted(at, offsets)) / size
        counts = np.diff(words.splits)
        triples = windows(words.hashes, 3)
        own[:, -5] = np.log1p(np.diff(offsets))
        own[:, -4] = np.log1p(counts)
        lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.splits]
        own[:, -3] = np.diff(lengths) / np.maximum(counts, 1)
        own[:, -2:] = [(len(np.unique(words.hashes[a:b])) / (b - a), len(np.unique(triples[a:b - 2])) / (b - a - 2) if b - a > 2 else 1)
                       if b > a else (0, 0) for a, b in zip(words.splits[:-1], words.splits[1:])]
    return out


class Forest(NamedTuple):
    """Complete binary trees of depth ``DEPTH``: node i's children are 2i + 1 and 2i + 2."""

    start: float
    statistic: np.ndarray  # tree x inner node
    above: np.ndarray  # go right if the statistic is above this
    leaf: np.ndarray  # tree x leaf

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for statistic, above, leaf in zip(self.statistic, self.above, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, statistic[node]] > above[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Forest:
    """Boost trees for the log loss, splitting on histograms of gradients."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges.T, x.T)], axis=1)
    columns = np.arange(x.shape[1]) * BINS
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    total = np.full(len(x), np.log(rate / (1 - rate)))
    inner, width = 2 ** DEPTH - 1, x.shape[1] * BINS
    forest = Forest(float(total[0]), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                    np.zeros((TREES, inner + 1)))
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(DEPTH):
            first, n = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + columns + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, x.shape[1]), n * width).reshape(n, -1, BINS).cumsum(axis=2)
                    for v in (slope, curve))
            score = lambda a, b: a * a / (b + 1.0)
            gain = score(g, h) + score(g[..., -1:] - g, h[..., -1:] - h) - score(g[..., -1:], h[..., -1:])
            gain[(h < 1) | (h[..., -1:] - h < 1)] = 0
            best = gain[..., :-1].reshape(n, -1).argmax(axis=1)
            column, cut = best // (BINS - 1), best % (BINS - 1)
            use = gain[np.arange(n), column, cut] > 1e-6
            forest.statistic[tree, first:first + n] = column
            forest.above[tree, first:first + n] = np.where(use, edges[cut, column], np.inf)
            own = node - first
            node = 2 * node + 1 + (use[own] & (binned[np.arange(len(x)), column[own]] > cut[own]))
        leaf = node - inner
        forest.leaf[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1.0)
        total += forest.leaf[tree][leaf]
    return forest


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score): the probability that a document is of good quality.

    At most ``sample`` labelled documents outside fold 0 of 5 train the trees;
    ``held_out`` marks that fold.  Without labels all scores are 0.5.
    """
    def columns(texts: pa.Array) -> dict[str, pa.Array]:
        return {"statistics": pa.array(list(statistics(texts)), pa.list_(pa.float64()))}

    rows = (map_texts(labelled_sample(docs, labels, "quality", sample), columns, "statistics array<double>")
            .orderBy("doc_id").toPandas())
    forest = grow(np.stack(rows["statistics"]), rows["label"].to_numpy(float)) if len(rows) else None

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        return {"score": pa.array(forest.predict(statistics(texts)) if forest else np.full(len(texts), 0.5))}

    return map_texts(docs.select("doc_id", is_fold("doc_id", 5, 0).alias("held_out"), "text"), score, "score double")
