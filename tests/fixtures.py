"""Small inputs built by the tests; all posts, handles and tags are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

# Edge cases: mixed case, repeats, punctuation, one-letter and digit-only tags,
# a double space (post 4), a newline (post 6), null and empty text.
EDGE_POSTS = [
    (1, "ann", "#Tea and #rain today", "2024-01-01 10:00:05"),
    (2, "bo", "more #tea #TEA", "2024-01-01 10:00:20"),
    (3, "cy", "#x #ok! a#b ## #café", "2024-01-01 10:00:29"),
    (4, "di", "#rain  #b_2 #tea", "2024-01-01 10:00:30"),
    (5, "ann", "#Tea and #rain today", "2024-01-01 10:01:10"),
    (6, "ed", "#42 line\n#tea", "2024-01-01 10:03:00"),
    (7, "flo", None, "2024-01-01 11:00:00"),
    (8, "gus", "", "2024-01-01 11:00:01"),
    (9, "hal", "#rain", "2024-01-02 10:59:59"),
    (10, "ivy", "late #b_2", "2024-01-02 23:00:00"),
]


def utc(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def edge_posts(spark):
    """Decoded-post layout: partition, offset, author, text, event_time."""
    rows = [(0, i, a, t, utc(ts)) for i, a, t, ts in EDGE_POSTS]
    return spark.createDataFrame(rows, "partition int, offset long, author string, text string, event_time timestamp")


def message(body) -> bytes | None:
    if body is None:
        return None
    return (body if isinstance(body, str) else json.dumps(body)).encode("utf-8")


def messages_df(spark, bodies):
    """Messages in the topic layout, one per body, offsets 0..n-1 in partition 0."""
    rows = [(None, message(b), "posts", 0, i, dt.datetime(2024, 1, 1, 0, 0, i % 60), 0) for i, b in enumerate(bodies)]
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    return spark.createDataFrame(rows, schema)


def counts_df(spark, pairs):
    return spark.createDataFrame(pairs, "word string, count long").select("word", F.col("count").cast("long"))
