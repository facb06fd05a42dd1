"""Near-duplicate documents: MinHash bands with sequential Bayesian verification.

1. Each text becomes its set of five-word shingles.  Equal sets form one class,
   so any number of exact copies costs one representative.
2. Representatives that share a band of their MinHash signature are candidates.
   Bands with the same members are compared once.
3. Within a band's group, signatures are compared batch by batch.  A pair is
   dropped once the posterior probability that its similarity reaches the
   threshold is below ``MISS``.  Only members with a surviving partner go on, and only
   their texts are fetched, to compare whole sets.
   Each group is searched breadth-first, and only against members not yet
   linked, so neither rows nor comparisons are made for all pairs of a group of
   mutual copies.  One link for each newly reached member comes out.
4. Connected components of the links are the duplicate groups.

Texts shorter than a shingle count as one shingle; null and empty texts have
none and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import map_texts
from tagpulse.llm.words import mix, split_words, windows
from tagpulse.operators.graph import connected_components
from tagpulse.session import materialize

SHINGLE = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
#: 28 bands of 5 hashes miss one pair in 2,000 at the threshold, far fewer above it.
BANDS, BAND_HASHES = 28, 5
#: Posterior probability below which a candidate is dropped.
MISS = 1e-4
#: Members of a band that one task compares; larger groups are compared block by block.
BLOCK = 4096
#: Hash values by which unwanted texts are told before they travel; bounds what is broadcast.
SLOTS = 1 << 21

_HASHES = BANDS * BAND_HASHES
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    sets = []
    for words in split_words(texts):
        runs = windows(words.hashes, SHINGLE)
        for a, b in zip(words.splits[:-1], words.splits[1:]):
            sets.append(np.unique(runs[a:b - SHINGLE + 1]) if b - a >= SHINGLE
                        else windows(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def _signatures(texts: pa.Array) -> dict[str, pa.Array]:
    sizes, classes, bands, marks = [], [], [], []
    for start in range(0, len(texts), 1024):
        sets = shingle_sets(texts[start:start + 1024])
        size = np.array([len(x) for x in sets])
        some = np.flatnonzero(size)
        sizes.append(size)
        least = np.zeros((_HASHES, len(sets)), dtype=np.uint64)
        own = np.zeros(len(sets), dtype=np.uint64)
        if len(some):
            shingles = np.concatenate(sets)
            offsets = np.concatenate([[0], np.cumsum(size[some])[:-1]])
            own[some] = mix(np.add.reduceat(mix(shingles), offsets) + size[some].astype(np.uint64))
            for i, m in enumerate(_MULTIPLIERS):
                least[i, some] = np.minimum.reduceat(shingles * m, offsets)
        classes.append(own)
        marks.append((least >> np.uint64(8)).astype(np.uint8).T)
        bands.append(np.stack([windows(least[i:i + BAND_HASHES].reshape(-1, order="F"), BAND_HASHES)[::BAND_HASHES]
                               + np.uint64(i) for i in range(0, _HASHES, BAND_HASHES)], axis=1))
    size, own = np.concatenate(sizes), np.concatenate(classes).view(np.int64)
    marks = np.ascontiguousarray(np.concatenate(marks))
    return {"n_shingles": pa.array(size, pa.int64()), "class": pa.array(own, pa.int64(), mask=size == 0),
            "bands": pa.FixedSizeListArray.from_arrays(
                pa.array(np.concatenate(bands).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
            "marks": pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(_HASHES), len(marks), [None, pa.py_buffer(marks)]).cast(pa.binary())}


def _least_matches(n: int) -> int:
    """Fewest equal marks among ``n`` that leave the threshold a posterior of at least MISS.

    With a uniform prior, the posterior probability of a match rate above t after m
    matches in n is that of at most m successes in n + 1 trials at rate t.
    """
    t, below = SIMILARITY / 100 + (1 - SIMILARITY / 100) / 256, 0.0
    for m in range(n + 1):
        below += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        if below >= MISS:
            return m
    return n


_BATCHES = [(a, a + BANDS, _least_matches(a + BANDS)) for a in range(0, _HASHES, BANDS)]


def _similar(marks: np.ndarray, at: int, others: np.ndarray) -> np.ndarray:
    """Those of the others whose signatures leave similarity to member ``at`` probable enough."""
    equal = np.zeros(len(others), dtype=np.int64)
    for a, b, least in _BATCHES:
        equal += (marks[others, a:b] == marks[at, a:b]).sum(axis=1)
        others, equal = others[equal >= least], equal[equal >= least]
    return others


def _search(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Breadth-first search of n members: each member, and those not reached before that are near it."""
    rest, queue = np.arange(n), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        found = near(at, rest)
        if len(found):
            yield at, found
            queue += found.tolist()
            rest = np.setdiff1d(rest, found, assume_unique=True)


def link_group(classes: np.ndarray, marks: np.ndarray, texts: pa.Array) -> list[tuple[int, int]]:
    """Links that connect all members whose similarity reaches the threshold, directly or through others."""
    classes, first = np.unique(classes, return_index=True)
    marks = marks[first]
    sets = shingle_sets(texts.take(pa.array(first)))
    size = np.array([len(x) for x in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    ends = np.cumsum(size)
    parts = [ids[e - n:e] for e, n in zip(ends, size)]
    present = np.zeros(int(ids.max()) + 1, dtype=bool)

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        rest = _similar(marks, at, rest)
        if not len(rest):
            return rest
        present[parts[at]] = True
        offsets = np.concatenate([[0], np.cumsum(size[rest])[:-1]])
        shared = np.add.reduceat(present[np.concatenate([parts[i] for i in rest])], offsets, dtype=np.int64)
        present[parts[at]] = False
        return rest[100 * shared >= SIMILARITY * (size[at] + size[rest] - shared)]

    return [(int(classes[at]), int(classes[i])) for at, found in _search(len(classes), near) for i in found]


def _marks(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint8).reshape(-1, _HASHES)


def _with_partners(group: pa.Table) -> pa.Table:
    """Members of a group with a partner whose signature is similar."""
    marks = _marks(group)
    some = np.zeros(len(marks), dtype=bool)
    for at, found in _search(len(marks), lambda at, rest: _similar(marks, at, rest)):
        some[at] = some[found] = True
    return group.filter(pa.array(some))


def _link(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    links = link_group(group["class"].to_numpy(), _marks(group), group["text"].combine_chunks())
    return pa.table({"u": pa.array([a for a, _ in links], pa.int64()), "v": pa.array([b for _, b in links], pa.int64())})


def _candidate_groups(signed: DataFrame) -> DataFrame:
    """(bucket, left, right, class, doc_id, text_key, marks) of the representatives that share a band and look alike."""
    chosen = materialize(signed.where("class IS NOT NULL").dropDuplicates(["class"]).drop("n_shingles"), "representatives")
    # Only class and bucket travel for each band; the rest joins those that share one.
    members = chosen.select("class", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
                   F.bit_xor(F.xxhash64("class")).alias("all"))
              .where("n > 1").groupBy("n", "low", "high", "all").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    groups = (members.join(shared.select("bucket", blocks.alias("blocks")), "bucket")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "class")
            .join(chosen.drop("bands"), "class"))
    return groups.groupBy("bucket", "left", "right").applyInArrow(_with_partners, groups.schema)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    ``component_id`` is the smallest doc_id among documents linked with it,
    directly or through others, itself included; ``kept`` marks that document.
    Rows that share a doc_id count as one document where their texts agree.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = materialize(map_texts(docs, _signatures, "n_shingles bigint, class bigint, bands array<bigint>, marks binary"),
                         "signatures")
    groups = materialize(_candidate_groups(signed), "candidates")
    wanted = groups.select("class", "doc_id", "text_key").distinct()
    # Texts that surely aren't wanted go before the shuffle, by a table of at most SLOTS numbers.
    slot = F.pmod("text_key", F.lit(SLOTS)).cast("int").alias("slot")
    docs = docs.join(F.broadcast(wanted.select(slot).distinct()), F.pmod("text_key", F.lit(SLOTS)).cast("int") == F.col("slot"), "left_semi")
    texts = (docs.alias("d").join(wanted.alias("w"), (F.col("d.text_key") == F.col("w.text_key"))
                                  & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))).select("w.class", "d.text"))
    links = (groups.select("bucket", "left", "right", "class", "marks").join(texts, "class")
             .groupBy("bucket", "left", "right").applyInArrow(_link, "u bigint, v bigint"))
    linked = connected_components(links)
    classes = signed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    joined = materialize(classes.join(linked.select(F.col("word").alias("class"), "component"), "class", "left")
                         .withColumn("component", F.coalesce("component", "class")), "classes")
    # Written first, so that the join may split a component of many classes.
    firsts = materialize(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    labels = joined.join(firsts, "component").select("class", "component_id")
    return (signed.select("doc_id", "n_shingles", "class").join(labels, "class", "left")
            .withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
