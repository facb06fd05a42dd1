"""Which words follow which: the word level of the suffix tree.

Counts of word pairs grow with the corpus, so no task and no driver holds them
all.  Each block of documents sends its distinct pairs to shards, packed as
bytes; a shard adds up what all blocks sent for its contexts, tests the
contexts, and returns to each block the counts of the block's own pairs, in the
order in which it asked.  So no pair travels back.

A context that occurs over ``SPLIT`` times has its followers dealt over several
shards.  It is kept without a test, which no shard could do alone and which so
many occurrences hardly ever fail.  Only the ``FREQUENT`` most frequent words
are treated so; any other makes up less than one in ``FREQUENT`` of all words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagpulse.llm.words import Words, mix

#: The token that closes each text; it also stands before the first word.
END = np.uint64(0)
#: Occurrences of a context from which on its followers are dealt over several shards.
SPLIT = 1 << 18
#: Words whose exact frequency each shard knows; it rates rarer ones like the last of them, which only understates a gain.
FREQUENT = 1 << 16
#: Nats by which a context must explain its followers better than their overall frequency does.
DIVERGENCE = 10.0
#: Pseudo-count of the shorter context's distribution.
SMOOTHING = 200.0

_STEP = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray, splits: np.ndarray) -> pa.Array:
    """Binary values that each hold the numbers between two splits."""
    offsets = (splits * values.itemsize).astype(np.int64)
    packed = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return packed.cast(pa.binary())


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed values, and where each value begins and ends among them."""
    column = column.cast(pa.large_binary()).combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    size = np.dtype(dtype).itemsize
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data.view(dtype), (offsets - offsets[0]) // size


class Frequent(NamedTuple):
    """The most frequent tokens, ascending by hash, with their counts, and the number of all tokens."""

    keys: np.ndarray
    counts: np.ndarray
    total: int

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Counts of listed tokens, 0 for all others."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def frequent_tokens(keys: np.ndarray, counts: np.ndarray, texts: int, total: int) -> Frequent:
    keys, counts = np.append(keys.astype(np.int64).view(np.uint64), END), np.append(counts, texts).astype(np.int64)
    order = np.argsort(keys)
    return Frequent(keys[order], counts[order], total)


class Pairs(NamedTuple):
    """Distinct (context, follower) of a block, ordered by shard, context and follower."""

    of_token: np.ndarray  # the pair of each token
    shard: np.ndarray
    context: np.ndarray
    follower: np.ndarray  # 32 bits suffice among the followers of one context


def tokens_of(part: Words) -> np.ndarray:
    """Word hashes of the texts of a slice, each text closed by ``END``."""
    return np.insert(part.hashes, part.splits[1:], END)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.ones(len(sorted_keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return new


def distinct_pairs(tokens: np.ndarray, frequent: Frequent, shards: int) -> Pairs:
    """The pairs of a block's tokens, each with the token before it."""
    context = np.concatenate([[END], tokens[:-1]])
    follower = tokens.astype(np.uint32)
    parts = (frequent.count(context) // SPLIT + 1).astype(np.uint64)
    shard = mix(context + (follower % parts) * _STEP + _STEP) % np.uint64(shards)
    order = np.lexsort((follower, context, shard))
    new = _starts(shard[order], context[order], follower[order])
    of_token = np.empty(len(tokens), dtype=np.int64)
    of_token[order] = np.cumsum(new) - 1
    first = order[new]
    return Pairs(of_token, shard[first].astype(np.int64), context[first], follower[first])


def request(block: int, pairs: Pairs, taught: np.ndarray) -> pa.Table:
    """One row for each shard: the block's pairs there, and how often its training texts hold them."""
    counts = np.bincount(pairs.of_token, taught, len(pairs.shard)).astype(np.int64)
    rows = np.append(np.flatnonzero(_starts(pairs.shard)), len(pairs.shard))
    contexts = np.flatnonzero(_starts(pairs.shard, pairs.context))
    in_row = np.searchsorted(contexts, rows)
    return pa.table({
        "shard": pairs.shard[rows[:-1]], "block": np.full(len(rows) - 1, block),
        "context": pack(pairs.context[contexts], in_row),
        "followers": pack(np.diff(np.append(contexts, len(pairs.shard))).astype(np.uint32), in_row),
        "follower": pack(pairs.follower, rows),
        # The high bytes are nearly always zero and take no room once compressed.
        "low": pack((counts & 255).astype(np.uint8), rows), "high": pack((counts >> 8).astype(np.uint32), rows)})


REQUEST = "shard bigint, block bigint, context binary, followers binary, follower binary, low binary, high binary"
ANSWER = "block bigint, shard bigint, low binary, high binary, total binary"


def answer(group: pa.Table, frequent: Frequent) -> pa.Table:
    """For each block, the training count of each pair and the total of each context, in the order asked.

    The total is negative if the context fails the test.
    """
    contexts, in_row = unpack(group["context"], np.uint64)
    sizes = unpack(group["followers"], np.uint32)[0].astype(np.int64)
    follower, rows = unpack(group["follower"], np.uint32)
    counts = unpack(group["low"], np.uint8)[0] + (unpack(group["high"], np.uint32)[0].astype(np.int64) << 8)
    context = np.repeat(contexts, sizes)
    order = np.lexsort((follower, context))
    new = _starts(context[order], follower[order])
    pair_counts = np.add.reduceat(counts[order], np.flatnonzero(new))
    first = order[new]
    new_context = _starts(context[first])
    starts = np.flatnonzero(new_context)
    totals = np.add.reduceat(pair_counts, starts)

    # 32 bits tell frequent tokens apart well enough for a test.
    short = frequent.keys.astype(np.uint32)
    by_short = np.argsort(short)
    at = np.minimum(np.searchsorted(short[by_short], follower[first]), len(short) - 1)
    at = by_short[at]
    listed = np.where(short[at] == follower[first], frequent.counts[at], frequent.counts.min())
    of_context = np.cumsum(new_context) - 1
    ratio = pair_counts / np.maximum(totals[of_context], 1) * max(frequent.total, 1) / np.maximum(listed, 1)
    gain = np.add.reduceat(pair_counts * np.log(np.where(pair_counts > 0, ratio, 1)), starts)
    signed = np.where((gain > DIVERGENCE) | (frequent.count(context[first][starts]) > SPLIT), totals, -totals)

    of_pair = np.empty(len(order), dtype=np.int64)
    of_pair[order] = np.cumsum(new) - 1
    counts = pair_counts[of_pair]
    asked = signed[of_context[of_pair[np.cumsum(sizes) - sizes]]]
    return pa.table({"block": group["block"], "shard": group["shard"], "low": pack((counts & 255).astype(np.uint8), rows),
                     "high": pack((counts >> 8).astype(np.uint32), rows), "total": pack(asked, in_row)})


class Known(NamedTuple):
    """For each token of a block: training counts of its pair, its context and itself, and whether the context is kept."""

    pair: np.ndarray
    context: np.ndarray
    own: np.ndarray
    kept: np.ndarray


def read_answers(answers: pa.Table, pairs: Pairs, tokens: np.ndarray, frequent: Frequent) -> Known:
    answers = answers.sort_by("shard")
    counts = unpack(answers["low"], np.uint8)[0] + (unpack(answers["high"], np.uint32)[0].astype(np.int64) << 8)
    of_pair = np.cumsum(_starts(pairs.shard, pairs.context)) - 1
    total = unpack(answers["total"], np.int64)[0][of_pair][pairs.of_token]
    # A shard sees only some of the followers of a frequent context; its own count is listed.
    listed = frequent.count(np.concatenate([[END], tokens[:-1]]))
    context = np.where(listed > 0, listed, np.abs(total))
    # Each word is the context of the token after it.
    own = np.append(context[1:], frequent.count(np.array([END])))
    return Known(counts[pairs.of_token], context, own, (total > 0) | (listed > SPLIT))


def context_scores(known: Known, shorter: np.ndarray) -> np.ndarray:
    """log10 probability of each token after the one before it, from ``shorter``, that of the token alone."""
    pair = np.log(np.maximum(known.pair, 1e-300))
    longer = np.logaddexp(pair, np.log(SMOOTHING) + shorter * np.log(10)) - np.log(known.context + SMOOTHING)
    return np.where(known.kept, longer / np.log(10), shorter)
