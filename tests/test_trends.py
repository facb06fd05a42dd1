"""Distinct posts, related tags, authors, leaderboards and trends on hand-made rows; all posts are made up."""

import datetime as dt
import random

from tagpulse.operators import distinct, temporal

MENTIONS = "author string, event_time timestamp, word string"


def at(hour, second=0, day=1):
    return dt.datetime(2024, 1, day) + dt.timedelta(hours=hour, seconds=second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_first_deliveries(spark):
    t = [at(0, i) for i in range(9)]
    posts = spark.createDataFrame([
        (1, 5, t[3], "ann", "x", t[0]), (0, 9, t[3], "ann", "x", t[0]), (0, 8, t[7], "ann", "x", t[0]),
        (0, 1, t[1], None, "x", None), (2, 2, t[0], None, "x", None), (0, 3, t[2], "", "x", None), (0, 4, t[2], "ann", "x ", t[0]),
    ], "partition int, offset bigint, timestamp timestamp, author string, text string, event_time timestamp")
    found = {(r.partition, r.offset): r for r in distinct.first_deliveries(posts).collect()}
    assert found.keys() == {(0, 9), (2, 2), (0, 3), (0, 4)}
    assert tuple(found[0, 9])[2:] == ("ann", "x", t[0], 3, t[3], t[7])
    assert tuple(found[2, 2])[2:] == (None, "x", None, 2, t[0], t[1])
    assert distinct.distinct_posts(posts).count() == 4


def _bursts(spark, words):
    """Mentions that burst six at a time at the given hours."""
    mentions = [(f"u{i}", at(h, i), w) for w, hours in words.items() for h in hours for i in range(6)]
    return mentions, lambda m: temporal.tag_bursts(temporal.window_counts(m))


def test_bursts_compare_with_the_day_before(spark):
    counts = [(at(0, 30 * i), n) for i, n in enumerate([4, 5, 5, 0, 9])] + [(at(24, 30), 5), (at(60), 5)]
    windows = spark.createDataFrame([("#a", t, n) for t, n in counts if n], "word string, window_start timestamp, window_count bigint")
    found = {r.window_start: r.trailing_avg for r in temporal.tag_bursts(windows, multiple=1500).collect()}
    # 5 * 2880 must exceed 1500 times the sum of the 24 hours before.
    assert found == {at(60): 0.0} | {t: s / 2880 for t, n, s in [(at(0, 30), 5, 4), (at(0, 60), 5, 9), (at(0, 120), 9, 14),
                                                                 (at(24, 30), 5, 19)] if n * 2880 > 1500 * s}


def _shuffled(node):
    """Rows that a finished plan wrote to shuffles."""
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return _shuffled(node.executedPlan())
    if "QueryStage" in name:
        return _shuffled(node.plan())
    metrics, below = node.metrics(), node.children()
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
    return own + sum(_shuffled(below.apply(i)) for i in range(below.size()))
