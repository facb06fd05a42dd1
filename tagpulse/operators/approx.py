"""Approximate answers with stated error bounds, for inputs too large to count exactly.

* distinct tags: HyperLogLog++ (``approx_count_distinct``), relative standard
  error 1.5% by default, so 5% is more than three standard errors.
* quartiles of per-tag counts: Greenwald-Khanna summaries
  (``percentile_approx``), deterministic rank error at most n / accuracy.
* most mentioned tags: frequent-items sketches (``approx_top_k``), each count
  off by at most 3.5 * N / tracked for N mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_tags(mention_rows: DataFrame, rsd: float = 0.015) -> DataFrame:
    """One row: distinct_tags, an estimate of the number of distinct words (0 for none)."""
    return mention_rows.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_tags"))


def approx_count_quartiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: p25, p50, p75, each an actual tag count near rank ceil(q * n); 0s when empty."""
    q = F.percentile_approx("count", [0.25, 0.5, 0.75], accuracy)
    agg = counts.agg(q.alias("q"))
    return agg.select(*[F.coalesce(F.col("q")[i], F.lit(0)).cast("long").alias(name)
                        for i, name in enumerate(("p25", "p50", "p75"))])


def approx_top_tags(mention_rows: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Up to k (word, count) with each count within 3.5 * N / tracked of the truth.

    Any tag whose true count beats the true k-th count by more than twice that
    error is in the list; tags too rare to tell from the error are left out.
    """
    top = mention_rows.agg(F.call_function("approx_top_k", "word", F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top").alias("word", "count"))
