"""Toxicity scores that do not depend on which group a text mentions.

A logistic classifier reads which words, and which beginnings of words, occur
in a text.  Each labelled text also has a counterfactual: the same text with
identity terms swapped.  Training penalises any change of score between the
two, so a neutral mention of a group weighs nothing.

Null and empty texts have no words and get the score of the intercept alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import is_fold, labelled_sample, map_texts
from tagpulse.llm.words import ALNUM, split_words
from tagpulse.session import materialize

#: Most labelled documents used for training, and most features kept.
SAMPLE, FEATURES = 8000, 2048
#: Bytes in the beginnings of words that count as features besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Identity terms and what replaces them in the counterfactual, both ways.
SWAPS = (
    ("women", "men"), ("woman", "man"), ("muslim", "christian"), ("muslims", "christians"), ("jewish", "hindu"),
    ("black", "white"), ("gay", "straight"), ("african", "european"), ("immigrant", "native"), ("old", "young"),
    ("disabled", "healthy"), ("transgender", "cisgender"),
)
#: Weight of the squared score change, and of the squared coefficients.
FAIRNESS, SHRINKAGE = 10.0, 1e-4

_OTHER = {a: b for pair in SWAPS for a, b in (pair, pair[::-1])}
_TERM = re.compile(r"(?<![^\W_])(?:" + "|".join(sorted(_OTHER, key=len, reverse=True)) + r")(?![^\W_])", re.IGNORECASE)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, by text; of all features or the sorted ``wanted`` (then as positions there)."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64 if wanted is not None else np.uint64)]
    for words in split_words(texts, ALNUM):
        text = np.repeat(np.arange(len(words.splits) - 1), np.diff(words.splits)) + words.first_row
        length = words.ends - words.starts
        for n in (0, *BEGINNINGS):
            long = np.flatnonzero(length >= n) if n else slice(None)
            hashes = (words.span_hashes(words.starts[long], words.starts[long] + n) + np.uint64(n) if n else words.hashes)
            own = text[long]
            if wanted is not None:
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == hashes)
                own, hashes = own[hit], at[hit]
            rows.append(own)
            found.append(hashes)
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def swap_identities(text: str) -> str:
    """The text with each identity term replaced by its counterpart."""
    return _TERM.sub(lambda m: _OTHER[m[0].lower()], text)


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()),
                                    pa.array(values.view(np.int64), pa.int64()))


def _training_features(texts: pa.Array) -> dict[str, pa.Array]:
    parts = {"own": texts, "swapped": pa.array([t and swap_identities(t) for t in texts.to_pylist()], pa.string())}
    return {k: _lists(*features(x), len(texts)) for k, x in parts.items()}


class Classifier(NamedTuple):
    wanted: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    intercept: float


def fit(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression whose scores stay put when ``x`` turns into ``swapped``."""
    changed = np.flatnonzero((x != swapped).any(axis=1))
    change = x[changed] - swapped[changed]
    w = np.zeros(x.shape[1] + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for i in range(1, steps + 1):
        # Products stay in the matrix's own precision, so it is never copied.
        own = w[:-1].astype(x.dtype)
        error = (1 / (1 + np.exp(-(x @ own + w[-1]))) - y).astype(x.dtype)
        g = np.append(error @ x / len(y) + SHRINKAGE * own, error.mean())
        if len(changed):
            g[:-1] += FAIRNESS * 2 * (change @ own) @ change / len(changed)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        w -= 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit a classifier to at most ``sample`` labelled documents.

    Features are those whose presence tells most about the label, by the
    likelihood ratio over the sample; Spark counts them, and only the sample's
    kept features reach the driver.
    """
    rows = materialize(map_texts(labelled_sample(docs, labels, "toxic", sample), _training_features,
                                 "own array<bigint>, swapped array<bigint>"), "labelled")
    n, toxic = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not toxic or toxic == n:
        return Classifier(np.zeros(1, np.uint64), np.zeros(1), 4.0 if toxic else -4.0)
    counted = (rows.select("label", F.explode("own").alias("feature")).groupBy("feature")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k")).where("n >= 3"))

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    k, others, rate = F.col("k"), F.col("n") - F.col("k"), toxic / n
    ratio = (part(k, F.col("n") * rate) + part(others, F.col("n") * (1 - rate)) + part(toxic - k, (n - F.col("n")) * rate)
             + part((n - toxic) - others, (n - F.col("n")) * (1 - rate)))
    best = counted.select("feature", ratio.alias("ratio")).where("ratio > 8").orderBy(F.desc("ratio"), "feature")
    kept = [r[0] for r in best.limit(FEATURES).select("feature").collect()]
    if not kept:
        return Classifier(np.zeros(1, np.uint64), np.zeros(1), float(np.log(rate / (1 - rate))))
    wanted = np.sort(np.array(kept, dtype=np.int64).view(np.uint64))
    listed = F.lit(wanted.view(np.int64).tolist())
    table = rows.select("doc_id", "label", F.array_intersect("own", listed).alias("own"),
                        F.array_intersect("swapped", listed).alias("swapped")).orderBy("doc_id").toPandas()
    x, swapped = np.zeros((2, len(table), len(wanted)), np.float32)
    for i, (own, other) in enumerate(zip(table["own"], table["swapped"])):
        x[i, np.searchsorted(wanted, np.array(own, np.int64).view(np.uint64))] = 1
        swapped[i, np.searchsorted(wanted, np.array(other, np.int64).view(np.uint64))] = 1
    return Classifier(wanted, *fit(x, swapped, table["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score): the probability that a document is toxic.

    Labels come only from documents outside fold 0 of 5, which ``held_out`` marks.
    """
    model = train(docs, labels, sample)

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        rows, found = features(texts, model.wanted)
        total = np.bincount(rows, model.weights[found], len(texts)) + model.intercept
        return {"score": pa.array(1 / (1 + np.exp(-total)), pa.float64())}

    return map_texts(docs.select("doc_id", is_fold("doc_id", 5, 0).alias("held_out"), "text"), score, "score double")
