"""Host-level quality rules.

Each document is measured once, in the JVM.  Rule failures are summed by host
(column ``source``), each host's failure rate is shrunk towards the corpus by a
beta prior fitted to all hosts, and hosts whose shrunk rate is too high lose
all their documents.  On the other hosts each document is judged by itself; the
worse its host, the fewer symbols and repeated lines it may have.

Null texts have no words and fail; a null host counts as the host ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import join_lookup
from tagpulse.session import materialize

MIN_WORDS = 50
#: Largest share of words that may lie in repeated three-word windows.
MAX_REPEATED = 0.5
#: Largest number of symbols for each word.
MAX_SYMBOLS = 1.0
#: Largest share of lines that may repeat an earlier line.
MAX_DUPLICATE_LINES = 0.5
#: A host goes when its shrunk failure rate under any one rule is above this.
MAX_HOST_FAILURES = 0.5

_SPACE = r"[\x20\x09-\x0D]+"


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    Repeated windows are found by sorting, within the row, one long per
    window: the low bits of a hash of its three words above the window's position.  Equal
    windows then have an equal neighbour, so the work is n log n for texts of any length.
    """
    df = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    df = _once(df, "words", F.array_remove(F.split("text", _SPACE), ""))
    df = _once(df, "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.select(
        "doc_id", "source", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("words"))).alias("bits"))
    window = F.transform("words", lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")).bitwiseOR(i.cast("long")))
    df = _once(df, "keys", F.sort_array(F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0)))))

    def same(x: Column, i: Column) -> Column:
        return F.call_function("shiftright", x.bitwiseXOR(F.get("keys", i)), F.col("bits")) == 0

    # Equal windows are among those with an equal neighbour.  The shift has cut their hashes, so
    # these few are sorted once more by their whole hashes.
    near = F.filter("keys", lambda x, i: same(x, i - 1) | same(x, i + 1))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1

    def whole(x: Column) -> Column:
        i = x.bitwiseAND(low).cast("int")
        return F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place"))

    df = _once(df, "near", F.sort_array(F.transform(near, whole))).drop("words", "keys")
    repeated = F.filter("near", lambda x, i: F.coalesce(x["hash"] == F.get("near", i - 1)["hash"], F.lit(False))
                        | F.coalesce(x["hash"] == F.get("near", i + 1)["hash"], F.lit(False)))
    df = _once(df, "at", F.sort_array(F.transform(repeated, lambda x: x["place"])))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return df.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                     covered.alias("n_repeat_words"))


def _failures(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"),
        "symbols": F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"),
        "duplicate_lines": F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines")})


_RULES = ("short", "repetitive", "symbols", "duplicate_lines")


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, rule, documents, failures, rate): failure rates shrunk by an empirical beta prior.

    For each rule the prior's mean is the corpus rate and its weight follows
    from how much the hosts' own rates vary, by the method of moments.
    """
    counts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("documents"),
                                        *[F.sum(F.col(r).cast("long")).alias(r) for r in _RULES])
    rows = materialize(counts.select("host", "documents", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("failures")) for r in _RULES])).alias("x"))
        .select("host", "documents", "x.*"), "hosts")
    own = F.col("failures") / F.col("documents")
    prior = rows.groupBy("rule").agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"), F.coalesce(F.var_samp(own), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("noise"))
    between = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-6))
    prior = prior.select("rule", "mean", F.greatest(
        F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0)).alias("weight"))
    return rows.join(F.broadcast(prior), "rule").select(
        "host", "rule", "documents", "failures",
        ((F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))).alias("rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics, own rule failures, ``base_failed``, ``host_rate`` and ``kept`` for each document.

    ``kept`` is false for documents that are too short or too repetitive, or have
    too many symbols or repeated lines, and for all documents of a host that
    fails.  The limits on symbols and repeated lines shrink by the host's rate.
    """
    judged = materialize(_failures(document_statistics(docs)).select(
        "*", (F.col("short") | F.col("repetitive")).alias("base_failed"),
        F.coalesce("source", F.lit("")).alias("host")), "statistics")
    hosts = materialize(host_rates(judged).groupBy("host").agg(F.max("rate").alias("host_rate")), "host-rates")
    trust = 1 - F.col("host_rate")
    clean = ((F.col("n_symbols") <= MAX_SYMBOLS * trust * F.col("n_words"))
             & (F.col("n_dup_lines") <= MAX_DUPLICATE_LINES * trust * F.col("n_lines")))
    return (join_lookup(judged, hosts, ["host"]).drop("host")
            .withColumn("kept", ~F.col("base_failed") & clean & (F.col("host_rate") <= MAX_HOST_FAILURES)))
