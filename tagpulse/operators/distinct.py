"""Posts without their replays: messages with equal author, text and time are one post.

Grouping treats nulls as equal and compares strings exactly.  It counts within
each task before the shuffle, so a post that was sent a million times costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST = ("author", "text", "event_time")


def first_deliveries(posts: DataFrame) -> DataFrame:
    """(partition, offset, author, text, event_time, deliveries, first_delivered, last_delivered) per distinct post.

    ``posts`` are decoded with the broker's ``timestamp``.  The first delivery has the
    earliest one, ties to the smaller partition, then the smaller offset.
    """
    # The hash comes first, so sorting for the aggregation compares numbers, not texts.
    grouped = posts.groupBy(F.xxhash64(*POST).alias("_hash"), *POST).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"), F.max("timestamp").alias("last_delivered"))
    return grouped.select("_first.partition", "_first.offset", *POST, "deliveries",
                          F.col("_first.timestamp").alias("first_delivered"), "last_delivered")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """(author, text, event_time), one row per distinct post."""
    return posts.select(*POST).distinct()
