"""Language-model scores from a probabilistic suffix tree.

A text is scored word by word, with one more token for its end.  Each token is
predicted from the longest known suffix of what stands before it:

* the word before it, if that word's followers diverge from the overall
  frequencies of words (see ``word_contexts``);
* else nothing, so that the token's own frequency counts;
* what frequencies leave over for new words goes to a tree of letters, which
  spells any word out, byte by byte, from the longest kept suffix of the last
  three.

Each distribution is smoothed towards that of the shorter context, and all
possible words together have probability 1.  Counts grow with the corpus and
are never sent anywhere whole: each block of documents receives its own.

Null texts count as empty; an empty text consists of its end.  Repeated rows
teach as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import is_fold
from tagpulse.llm.word_contexts import (ANSWER, FREQUENT, REQUEST, Frequent, answer, context_scores, distinct_pairs,
                                         frequent_tokens, read_answers, request, tokens_of)
from tagpulse.llm.words import Words, split_words
from tagpulse.session import materialize

#: Symbols: the terminator, the most frequent bytes, and one symbol for all other bytes.
SYMBOLS = 64
#: Pseudo-count of the shorter context's distribution.
SMOOTHING = 4.0
#: Nats by which a context must explain its next symbols better than the shorter one does.
DIVERGENCE = 10.0
#: Documents that are scored together.
BLOCK = 2048

_WORD, _BYTES, _CONTEXT = 0, 1, 2


def _spelled(words: Words, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts of a slice, terminators included, and the offset of each text."""
    lengths = words.ends - words.starts
    texts = len(words.splits) - 1
    text = np.repeat(np.arange(texts), np.diff(words.splits))
    before = np.cumsum(lengths) - lengths
    first = before + np.arange(len(lengths)) + text
    size = int(lengths.sum())
    out = np.zeros(size + len(lengths) + texts, dtype=np.uint32)
    inside = np.arange(size) - np.repeat(before, lengths)
    out[np.repeat(first, lengths) + inside] = symbol[words.data[np.repeat(words.starts, lengths) + inside]]
    spelled = np.concatenate([[0], np.cumsum(lengths + 1)])[words.splits]
    return out, spelled + np.arange(texts + 1)


def _codes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each symbol with the three before it in its text, as one number; a text begins after terminators."""
    code = symbols.copy()
    starts = offsets[:-1]
    for back in (1, 2, 3):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for i in range(back):
            earlier[np.minimum(starts + i, len(earlier) - 1)] = 0
        code += earlier * np.uint32(SYMBOLS ** back)
    return code


def _count(docs: DataFrame, count) -> DataFrame:
    """Sum (kind, key, n) over what ``count`` yields for each batch of texts and at the end of each task."""
    def run(batches):
        counter = count()
        next(counter)
        for batch in batches:
            for start in range(0, batch.num_rows, 2 * BLOCK):
                for rows in counter.send(batch.column("text").slice(start, 2 * BLOCK)):
                    yield _rows(*rows)
                next(counter)
        for rows in counter.send(None):
            yield _rows(*rows)

    return (docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys.astype(np.int64)),
                                       pa.array(counts, pa.int64())], names=["kind", "key", "n"])


def _byte_counter():
    total = np.zeros(256, dtype=np.int64)
    while (texts := (yield)) is not None:
        for words in split_words(texts):
            total += np.bincount(words.data, minlength=256)
        yield []
    yield [(_BYTES, np.arange(256), total)]


def _symbol_table(training: DataFrame) -> np.ndarray:
    """The symbol of each byte, by the bytes' frequency in the training texts."""
    counts = np.zeros(256, dtype=np.int64)
    for row in _count(training, _byte_counter).collect():
        counts[row["key"]] = row["n"]
    counts[[9, 10, 11, 12, 13, 32]] = -1
    order = np.argsort(-counts, kind="stable")[:SYMBOLS - 2]
    symbol = np.full(256, SYMBOLS - 1, dtype=np.uint32)
    symbol[order] = np.arange(1, SYMBOLS - 1)
    return symbol


def _corpus_counts(training: DataFrame, symbol: np.ndarray) -> DataFrame:
    """(kind, key, n): how often each word and each symbol after three others occurs."""
    def counter():
        contexts = np.zeros(SYMBOLS ** 4, dtype=np.uint32)
        while (texts := (yield)) is not None:
            hashes = [np.zeros(0, np.uint64)]
            for words in split_words(texts):
                np.add.at(contexts, _codes(*_spelled(words, symbol)), np.uint32(1))
                hashes.append(words.hashes)
            keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield [(_WORD, keys.view(np.int64), counts)]
        at = np.flatnonzero(contexts)
        yield [(_CONTEXT, at, contexts[at])]

    return _count(training, counter)


def build_tree(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol after each three symbols, from how often each such code occurs.

    Contexts that pass the divergence test are kept and smoothed, shortest
    first; the others hold what their longest kept suffix predicts.
    """
    s = SYMBOLS
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order].astype(float)
    cuts = np.searchsorted(codes, np.arange(s + 1) * s ** 3)

    def longer(n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total = n.sum(axis=-1, keepdims=True)
        gain = np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(total, 1) / shorter), 0).sum(axis=-1, keepdims=True)
        return np.where(gain > DIVERGENCE, (n + SMOOTHING * shorter) / (total + SMOOTHING), shorter)

    two = np.bincount(codes % s ** 3, counts, s ** 3).reshape(s, s, s)
    one = two.sum(axis=0)
    none = one.sum(axis=0) + 0.5
    p = longer(two, longer(one, none / none.sum()))
    table = np.empty((s, s, s, s), dtype=np.float32)
    for i in range(s):
        own = slice(cuts[i], cuts[i + 1])
        table[i] = np.log10(longer(np.bincount(codes[own] - i * s ** 3, counts[own], s ** 3).reshape(s, s, s), p))
    # Bytes without a symbol of their own are equally likely.
    table[..., -1] -= np.log10(256 - 6 - (s - 2))
    return table.ravel()


def _token_scores(counts: np.ndarray, spelled: np.ndarray, discount: float, total: int, distinct: int) -> np.ndarray:
    """log10 probability of tokens, from their training counts and their log10 probability under the tree."""
    if not total:
        return spelled
    own = np.log(np.maximum(counts - discount, 1e-300) / total)
    rest = spelled * np.log(10) + np.log(discount * distinct / total)
    return np.where(counts > 0, np.logaddexp(own, rest), rest) / np.log(10)


def score_likelihood(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each document.

    Documents outside fold 0 of 10 teach the model.  ``score`` is the log10
    probability of the whole text; ``base_score`` that of its words and end
    under smoothed word frequencies.
    """
    spark = docs.sparkSession
    training = docs.where(~is_fold("doc_id", 10, 0))
    symbol = _symbol_table(training)
    counts = materialize(_corpus_counts(training, symbol), "counts")
    contexts = counts.where(F.col("kind") == _CONTEXT).select("key", "n").toArrow()
    table = spark.sparkContext.broadcast(build_tree(contexts["key"].to_numpy(), contexts["n"].to_numpy()))
    known = counts.where(F.col("kind") == _WORD).select("key", "n")
    words, distinct, once, twice = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                             F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # The usual estimate for absolute discounting, kept between 0 and 1.
    discount = (once + 1) / (once + 2 * twice + 2)
    ends = training.count()
    total, distinct = words + ends, distinct + (ends > 0)
    top = known.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    # A plain tuple, since executors can't import this package to read a broadcast value.
    shared = spark.sparkContext.broadcast(tuple(frequent_tokens(top["key"].to_numpy(), top["n"].to_numpy(), ends, total)))

    blocks = max(1, -(-docs.count() // BLOCK))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.select("doc_id", is_fold("doc_id", 10, 0).alias("held_out"), "text",
                         F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
             .repartition(parts, "block"))

    def ask(group: pa.Table) -> pa.Table:
        slices = list(split_words(group["text"]))
        pairs = distinct_pairs(np.concatenate([tokens_of(x) for x in slices]), Frequent(*shared.value), blocks)
        lengths = np.concatenate([np.diff(x.splits) + 1 for x in slices])
        taught = np.repeat(~group["held_out"].to_numpy(), lengths)
        return request(group["block"][0].as_py(), pairs, taught)

    answers = (texts.groupBy("block").applyInArrow(ask, REQUEST)
               .groupBy("shard").applyInArrow(lambda group: answer(group, Frequent(*shared.value)), ANSWER))

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        frequent = Frequent(*shared.value)
        tokens, lengths, spelled = [], [], []
        for part in split_words(group["text"]):
            tokens.append(tokens_of(part))
            lengths.append(np.diff(part.splits) + 1)
            symbols, offsets = _spelled(part, symbol)
            ends_at = np.flatnonzero(symbols == 0) + 1
            spelled.append(np.add.reduceat(table.value[_codes(symbols, offsets)], np.append(0, ends_at[:-1]), dtype=np.float64))
        tokens, lengths = np.concatenate(tokens), np.concatenate(lengths)
        found = read_answers(answers, distinct_pairs(tokens, frequent, blocks), tokens, frequent)
        alone = _token_scores(found.own, np.concatenate(spelled), discount, total, distinct)
        starts = np.cumsum(lengths) - lengths
        known, base, scores = (np.add.reduceat(x, starts) for x in (
            (found.own > 0).astype(np.int64), np.log10((found.own + 0.1) / (total + 0.1 * (distinct + 1))),
            context_scores(found, alone)))
        return pa.table({"doc_id": group["doc_id"], "held_out": group["held_out"], "n_tokens": lengths, "n_known": known,
                         "train_tokens": np.full(len(group), total), "base_score": base, "score": scores})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
