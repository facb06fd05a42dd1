"""Benchmark decontamination by winnowing.

Every window of ten benchmark words is represented by the smallest hash among
its five-word grams.  A document window whose own smallest gram is among those
fingerprints is a candidate; candidates are joined with the whole windows of
the benchmark, so each shared span of ten words or more is found, and nothing
else.  The fingerprints reach the tasks as a bitmap of fixed size, whatever the
size of the benchmark; a false hit there only adds a candidate.

Null and empty texts have no words and match nothing.  An item shorter than a
window counts as one window of its own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import join_lookup, map_texts
from tagpulse.llm.words import ALNUM, split_words, windows
from tagpulse.session import materialize

WINDOW = 10
GRAM = 5
#: The bitmap has 2 to this power bits (8 MB).
BITMAP_BITS = 26

_WINDOW_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("hash", pa.int64()), ("slot", pa.int64())])
_WINDOWS = "array<struct<start:bigint,length:bigint,hash:bigint,slot:bigint>>"


def _slots(hashes: np.ndarray, length: int) -> np.ndarray:
    """Bitmap position of the smallest gram of each window of ``length`` words."""
    grams = windows(hashes, min(GRAM, length))
    n = max(len(hashes) - length + 1, 0)
    least = grams[:n].copy()
    for i in range(1, length - min(GRAM, length) + 1):
        np.minimum(least, grams[i:i + n], out=least)
    return (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, length, hash, slot) of each window of each item."""
    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        found = []
        for words in split_words(texts, ALNUM):
            for a, b in zip(words.splits[:-1], words.splits[1:]):
                length = int(min(window, b - a))
                own = words.hashes[a:b]
                found.append([] if not length else [
                    (i, length, h, s) for i, (h, s) in
                    enumerate(zip(windows(own, length).view(np.int64).tolist(), _slots(own, length).tolist()))])
        return {"windows": pa.array(found, pa.list_(_WINDOW_TYPE))}

    return (map_texts(items.select("item_id", "text"), measure, f"windows {_WINDOWS}")
            .select("item_id", F.explode("windows").alias("w")).select("item_id", "w.length", "w.hash", "w.slot")
            .distinct())


def _bitmap(found: DataFrame) -> np.ndarray:
    """One bit for each slot in use: at most 2^20 whole numbers reach the driver."""
    rows = (found.groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("bits"))
            .toArrow())
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _candidates(texts: pa.Array, bitmap: np.ndarray, lengths: list[int]) -> dict[str, pa.Array]:
    counts, rows, found = [], [], []
    for words in split_words(texts, ALNUM):
        counts.append(np.diff(words.splits))
        for length in lengths:
            slots = _slots(words.hashes, length)
            at = np.flatnonzero((bitmap[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1))
            text = np.searchsorted(words.splits, at, side="right") - 1
            inside = at + length <= words.splits[text + 1]
            at, text = at[inside], text[inside]
            hashes = [int(windows(words.hashes[i:i + length], length)[0]) for i in at]
            rows.append(text + words.first_row)
            found += [(int(i), length, h - (h >> 63 << 64), 0) for i, h in zip(at - words.splits[text], hashes)]
    rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return {"n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            "windows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                pa.array([found[i] for i in order], _WINDOW_TYPE))}


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``item_ids`` lists the items whose windows occur, as sorted strings.
    """
    known = materialize(benchmark_windows(items, window), "benchmark")
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(known))
    measured = materialize(
        map_texts(docs.select("doc_id", "text"), lambda texts: _candidates(texts, bitmap.value, lengths),
                  f"n_words bigint, windows {_WINDOWS}").withColumn("row", F.monotonically_increasing_id()), "windows")
    candidates = (measured.select("row", F.explode("windows").alias("w"))
                  .select("row", "w.start", (F.col("w.start") + F.col("w.length")).alias("end"), "w.length", "w.hash"))
    hits = join_lookup(candidates, known.select("item_id", "length", "hash").distinct(), ["length", "hash"], "inner")
    items_hit = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    words_hit = (hits.select("row", "start", "end").distinct()
                 .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
                 .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    return (measured.drop("windows").join(items_hit, "row", "left").join(words_hit, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
