"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in runs of ``RUN`` bytes, forwards and backwards, and
gives every byte a probability for each language; their mean over the whole
text decides.  It is trained in numpy by backpropagation through time on a
bounded sample of labelled documents, then applied to all documents in
parallel.

Null texts and texts without a letter are undetermined (``und``, score 0).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import is_fold, map_texts, remainder
from tagpulse.llm.words import text_bytes
from tagpulse.operators.ranking import top_k_per_group

RUN = 64
HIDDEN = 8
#: Documents of each language, and runs of each document, that training sees.
SAMPLE_DOCUMENTS, SAMPLE_RUNS = 400, 8
#: Runs read side by side; small enough for the processor's cache.
_BATCH = 4096


class Direction(NamedTuple):
    """Weights of one reading direction: byte inputs and recurrences of the three gates, and outputs."""

    update_in: np.ndarray
    reset_in: np.ndarray
    new_in: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    new: np.ndarray
    out: np.ndarray


class Network(NamedTuple):
    languages: list[str]
    forwards: Direction
    backwards: Direction
    bias: np.ndarray


def _gate(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += 1
    x *= np.float32(0.5)
    return x


def _step(w: Direction, byte: np.ndarray, h: np.ndarray):
    z = _gate(w.update_in.take(byte, 0) + h @ w.update)
    r = _gate(w.reset_in.take(byte, 0) + h @ w.reset)
    n = w.new_in.take(byte, 0)
    n += (r * h) @ w.new
    np.tanh(n, out=n)
    return z, r, n, n + z * (h - n)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _back(w: Direction, runs: np.ndarray, steps: list, error: np.ndarray) -> Direction:
    """Gradients of one direction; ``runs`` and ``error`` are in reading order."""
    grads = Direction(*[np.zeros_like(x) for x in w])
    inputs = np.empty((3, *runs.shape, HIDDEN), np.float32)
    later = np.zeros((runs.shape[1], HIDDEN), np.float32)
    for t in range(len(runs) - 1, -1, -1):
        before, z, r, n, h = steps[t]
        grads.out[...] += h.T @ error[t]
        d = later + error[t] @ w.out.T
        dn = d * (1 - z) * (1 - n * n)
        dz = d * (before - n) * z * (1 - z)
        through = dn @ w.new.T
        dr = through * before * r * (1 - r)
        later = d * z + through * r + dz @ w.update.T + dr @ w.reset.T
        grads.update[...] += before.T @ dz
        grads.reset[...] += before.T @ dr
        grads.new[...] += (r * before).T @ dn
        inputs[:, t] = dz, dr, dn
    seen = np.zeros((runs.size, 256), np.float32)
    seen[np.arange(runs.size), runs.ravel()] = 1
    return grads._replace(**{k: seen.T @ inputs[i].reshape(-1, HIDDEN)
                             for i, k in enumerate(("update_in", "reset_in", "new_in"))})


def train(runs: np.ndarray, languages: np.ndarray, epochs: int = 2, batch: int = 128, rate: float = 0.02) -> Network:
    """Fit a network to runs (one row of ``RUN`` bytes each) and the language of each."""
    names, target = np.unique(languages, return_inverse=True)
    rng = np.random.default_rng(3)
    shapes = [(256, HIDDEN)] * 3 + [(HIDDEN, HIDDEN)] * 3 + [(HIDDEN, len(names))]
    ways = [Direction(*[rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]) for _ in range(2)]
    bias = np.zeros(len(names), np.float32)
    weights = [*ways[0], *ways[1], bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    count = 0
    for _ in range(epochs):
        order = rng.permutation(len(runs))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            read = runs[chosen].T
            steps, scores = [], np.zeros((RUN, len(chosen), len(names)), np.float32) + bias
            for w, way in zip(ways, (1, -1)):
                h, own = np.zeros((len(chosen), HIDDEN), np.float32), []
                for byte in read[::way]:
                    z, r, n, after = _step(w, byte, h)
                    own.append((h, z, r, n, after))
                    h = after
                scores[::way] += np.stack([s[-1] for s in own]) @ w.out
                steps.append(own)
            error = _softmax(scores)
            error[:, np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen) * RUN
            grads = [g for w, way, own in zip(ways, (1, -1), steps) for g in _back(w, read[::way], own, error[::way])]
            count += 1
            for w, g, m, s in zip(weights, [*grads, error.sum(axis=(0, 1))], means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** count)) / (np.sqrt(s / (1 - 0.99 ** count)) + 1e-8)
    return Network(names.tolist(), *ways, bias)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of consecutive texts (zero-padded), the bytes in each, and the text of each."""
    sizes = np.diff(offsets)
    counts = -(-sizes // RUN)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * RUN
    length = np.minimum(sizes[text] - first, RUN)
    at = (offsets[:-1][text] + first)[:, None] + np.arange(RUN)
    inside = np.arange(RUN) < length[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0), length, text


def _label(net: Network, runs: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Sum over each run's bytes of their language probabilities."""
    read = np.ascontiguousarray(runs.T)
    scores = np.zeros((RUN, len(runs), len(net.languages)), np.float32)
    h = np.zeros((len(runs), HIDDEN), np.float32)
    for t in range(RUN):
        h = _step(net.forwards, read[t], h)[-1]
        scores[t] = h @ net.forwards.out
    total = np.zeros((len(runs), len(net.languages)), np.float32)
    h = np.zeros((len(runs), HIDDEN), np.float32)
    for t in range(RUN - 1, -1, -1):
        # Padding comes first in this direction and leaves no trace.
        h = _step(net.backwards, read[t], h)[-1] * (t < length)[:, None]
        x = scores[t] + h @ net.backwards.out + net.bias
        np.exp(x, out=x)
        x *= ((t < length) / x.sum(axis=1))[:, None]
        total += x
    return total


def _predict(net: Network, texts: pa.Array) -> dict[str, pa.Array]:
    mean = np.zeros((len(texts), len(net.languages)))
    for row, data, offsets in text_bytes(texts):
        if len(data):
            runs, length, text = _runs(data, offsets)
            for a in range(0, len(runs), _BATCH):
                np.add.at(mean, text[a:a + _BATCH] + row, _label(net, runs[a:a + _BATCH], length[a:a + _BATCH]))
            mean[row:row + len(offsets) - 1] /= np.maximum(np.diff(offsets), 1)[:, None]
    return {"language": pa.array(np.array(net.languages, dtype=object)[mean.argmax(axis=1)], pa.string()),
            "score": pa.array(np.minimum(mean.max(axis=1), 1.0), pa.float64())}


def _sample_runs(texts: pa.Array) -> dict[str, pa.Array]:
    """``SAMPLE_RUNS`` runs spread evenly over each whole text."""
    out: list[list[bytes]] = []
    for _, data, offsets in text_bytes(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            starts = np.unique(np.linspace(a, max(a, b - RUN), SAMPLE_RUNS).astype(int)) if b > a else []
            out.append([data[i:min(i + RUN, b)].tobytes().ljust(RUN, b"\0") for i in starts])
    return {"runs": pa.array(out, pa.list_(pa.binary()))}


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, language, score) for each document.

    Only documents whose id falls outside fold 1 of 3 teach the network, and
    ``held_out`` marks the others.
    """
    known = (docs.where(F.col("lang").isNotNull() & (remainder("doc_id", 3) != 1)).select("doc_id", "lang")
             .withColumn("key", F.xxhash64("doc_id")))
    chosen = top_k_per_group(known, ["lang"], [F.col("key"), F.col("doc_id")], SAMPLE_DOCUMENTS, "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    rows = (map_texts(texts, _sample_runs, "runs array<binary>")
            .select("doc_id", "lang", F.posexplode("runs").alias("at", "run")).toPandas().sort_values(["doc_id", "at"]))
    result = docs.select("doc_id", is_fold("doc_id", 3, 1).alias("held_out"), "text",
                         F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if rows.empty:
        return result.select("doc_id", "held_out", F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    net = train(np.frombuffer(b"".join(rows["run"]), np.uint8).reshape(-1, RUN), rows["lang"].to_numpy(dtype=str))
    return (map_texts(result, lambda batch: _predict(net, batch), "language string, score double")
            .select("doc_id", "held_out", F.when(F.col("lettered"), F.col("language")).otherwise("und").alias("language"),
                    F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score")))
