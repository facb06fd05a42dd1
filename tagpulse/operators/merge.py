"""Upserts of new counts into stored keyed tables, as pure DataFrame folds.

Each merge is a union of the stored rows and the delta followed by one
group-by on the key: one shuffle, map-side combined, no join.  Writing the
result is left to `tagpulse.sources.results`, which makes reruns idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import earlier
from tagpulse.operators.counts import rank_tags


def merge_add(stored: DataFrame, delta: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Per key: stored count + delta count (missing side 0), later of the two times."""
    both = stored.select(*keys, "count", time_col).unionByName(delta.select(*keys, "count", time_col))
    return both.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"), F.max(time_col).alias(time_col))


def merge_trends(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """(word, count, rank, last_seen): counts added, rank recomputed over the merged counts."""
    merged = merge_add(stored, delta, ["word"], "last_seen")
    return rank_tags(merged).select("word", "count", "rank", "last_seen")


def merge_set(stored: DataFrame, delta: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key: the delta's values when it has the key, else the stored ones (last write wins)."""
    both = (stored.select(*keys, *values, F.lit(0).alias("_side"))
            .unionByName(delta.select(*keys, *values, F.lit(1).alias("_side"))))
    newest = F.max_by(F.struct(*values), F.col("_side"))
    return both.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def expire_stale(table: DataFrame, time_col: str, as_of: Column, ttl: str) -> DataFrame:
    """Rows refreshed within ``ttl`` (a duration such as ``'7 days'``) before ``as_of``."""
    return table.where(F.col(time_col) >= earlier(as_of, ttl))
