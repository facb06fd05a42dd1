"""Periodic runs: stretches of words that repeat with a fixed period, such as looped phrases and copied list items.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least four periods and six words long, that no neighbouring word
extends.  Each text is searched whole, at every period:

* Periods up to ``SHORT`` are found by comparing the text with itself at that lag.
* Longer periods are searched scale by scale, each scale twice the last.  At
  scale s every position has a hash of its next s words, and the minima of
  sliding windows are kept.  Inside a run with a period of s/2 to s these
  minima repeat exactly one period apart, so the next equal minimum gives a seed,
  which is extended by comparing words.

Work is proportional to the words of a text at each scale, and only texts long
enough for a scale's periods take part in it.  Words compare exactly, by 64-bit hashes.
Null and empty texts have no runs.  Rows are judged each by itself, so repeated
rows and ids stay as they are, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.texts import map_texts
from tagpulse.llm.words import Words, mix, split_words

#: Longest period that is searched by direct comparison; a power of two.
SHORT = 8
#: Periods that a run holds at least, and its shortest length in words.
REPEATS, LEAST = 4, 6

_STEP = np.uint64(0xD6E8FEB86659FD93)
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_FIELDS = ("start", "length", "period")
_RUNS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN_FIELDS]))


def _ahead(values: np.ndarray, by: int, fill: int) -> np.ndarray:
    """Each position's value ``by`` places further on."""
    out = np.full_like(values, fill)
    out[:len(values) - by] = values[by:]
    return out


def _behind(values: np.ndarray, by: int, fill: int) -> np.ndarray:
    out = np.full_like(values, fill)
    out[by:] = values[:len(values) - by]
    return out


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width`` positions."""
    least, step = hashes, 1
    while step < width and step < len(hashes):
        least = np.minimum(least, _ahead(least, step, np.iinfo(np.uint64).max))
        step *= 2
    most, step = least, 1
    while step < width and step < len(hashes):
        most = np.maximum(most, _behind(most, step, 0))
        step *= 2
    return np.flatnonzero(most == hashes)


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of the two arrays agree."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = np.flatnonzero(a[done:min(done + step, n)] != b[done:min(done + step, n)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def _at_lag(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    """Runs of one period, by comparing each word with the one a period later."""
    if len(words) <= period:
        return
    same = np.zeros(len(words) - period + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] + period >= max(LEAST, REPEATS * period)].tolist():
        yield start, end - start + period, period


def _at_scale(words: np.ndarray, hashes: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs whose period is above half of ``scale`` and at most ``scale``; ``hashes`` cover ``scale`` words each."""
    at = _window_minima(hashes, scale // 2)
    at = at[np.argsort(hashes[at], kind="stable")]
    period = at[1:] - at[:-1]
    seeds = (hashes[at[1:]] == hashes[at[:-1]]) & (period > scale // 2) & (period <= scale)
    period, at = period[seeds], at[:-1][seeds]
    order = np.lexsort((at, period))
    last, covered = 0, 0
    for p, i in zip(period[order].tolist(), at[order].tolist()):
        if p == last and i < covered:  # in the stretch just extended
            continue
        start = i - _equal_ahead(words[:i][::-1], words[:i + p][::-1])
        last, covered = p, i + _equal_ahead(words[i:], words[i + p:])
        if covered - start + p >= REPEATS * p:
            yield start, covered - start + p, p


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """(text, start, length, period) of each run, by text, start and period; texts are arrays of word hashes."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    # A mark that equals no word stands after each text, so nothing repeats across texts.
    marks = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _STEP + np.uint64(0x5BD1E995))
    words = np.concatenate([x for t, m in zip(texts, marks) for x in (t, [m])]) if texts else np.zeros(0, np.uint64)
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    place = np.arange(len(words))  # where each element stood before shorter texts were left out
    found = [(s, n, p) for period in range(1, SHORT + 1) for s, n, p in _at_lag(words, period)]
    hashes, width = words, 1
    while len(words):
        hashes = mix(hashes * _STEP + _ahead(hashes, width, 0)) if width < len(hashes) else hashes
        width *= 2
        if width <= SHORT:
            continue
        enough = lengths >= REPEATS * (width // 2 + 1)
        keep = np.repeat(enough, lengths + 1)
        words, hashes, place, lengths = words[keep], hashes[keep], place[keep], lengths[enough]
        found += [(int(place[s]), n, p) for s, n, p in _at_scale(words, hashes, width)]
    runs = np.array(found, dtype=np.int64).reshape(-1, 3)
    # A run is also found at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - first[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _kept_words(slice_: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words outside the repetitions, joined by single spaces; a run's first period stays."""
    dropped = np.zeros(len(slice_.starts) + 1, dtype=np.int64)
    np.add.at(dropped, slice_.splits[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(dropped, slice_.splits[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    starts, size = slice_.starts[kept], slice_.ends[kept] - slice_.starts[kept] + 1
    ends = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(starts - ends[:-1], size) + np.arange(ends[-1])
    data = np.append(slice_.data, np.uint8(32))[source]
    data[ends[1:] - 1] = 32
    splits = np.searchsorted(kept, slice_.splits)  # first kept word of each text
    last = splits[1:][splits[1:] > splits[:-1]]
    stays = np.ones(len(data), dtype=bool)
    stays[ends[last] - 1] = False  # no space after a text's last word
    offsets = np.concatenate([[0], np.cumsum(stays)])[ends[splits]]
    return pa.Array.from_buffers(pa.large_string(), len(splits) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])]).cast(pa.string())


def _measure(texts: pa.Array) -> dict[str, pa.Array]:
    runs, kept = [], []
    for part in split_words(texts, lower=False):
        found = find_runs([part.hashes[a:b] for a, b in zip(part.splits[:-1], part.splits[1:])])
        offsets = np.searchsorted(found[:, 0], np.arange(len(part.splits)))
        fields = [pa.array(found[:, i]) for i in (1, 2, 3)]
        runs.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, _RUN_FIELDS)))
        kept.append(_kept_words(part, found))
    return {"runs": pa.concat_arrays(runs) if runs else pa.array([], _RUNS_ARROW),
            "collapsed": pa.concat_arrays(kept) if kept else pa.array([], pa.string())}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each document.

    ``runs`` lists start (word number from 0), length in words and smallest
    period of each run, by start, then period.  ``collapsed`` is the text with
    each run cut down to its first period and single spaces between words;
    null texts give no runs and an empty text.
    """
    return map_texts(docs.select("doc_id", "text"), _measure, f"runs {_RUNS}, collapsed string")
