"""Stored tables survive failed rewrites; bodies, times and reports follow their definitions."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import reports
from tagpulse.operators.graph import connected_components
from tagpulse.operators.merge import expire_stale, merge_add
from tagpulse.sources.messages import decode_posts, invalid_messages
from tagpulse.sources.results import BatchTable, VersionedTable


def _counts(spark, **rows):
    return spark.createDataFrame([("#" + k, v, dt.datetime(2024, 1, 1)) for k, v in rows.items()],
                                 "word string, count bigint, last_seen timestamp")


@pytest.mark.parametrize("make", [VersionedTable, lambda root: BatchTable(root, ["word"], "set")])
def test_failed_rewrite_keeps_the_complete_result(spark, make):
    table = make(tempfile.mkdtemp(prefix="results-"))
    rows = _counts(spark, aa=2)
    table.write(rows, 0)
    with pytest.raises(Exception, match="made-up failure"):
        table.write(rows.withColumn("count", F.raise_error(F.lit("made-up failure")).cast("bigint")), 0)
    assert table.read(spark).first()["count"] == 2


def test_second_merge_and_its_rerun(spark):
    table = VersionedTable(tempfile.mkdtemp(prefix="results-"))
    table.write(_counts(spark, aa=2), 0)
    for _ in range(2):
        base = table.read(spark, table.latest_before(spark, 1))
        table.write(merge_add(base, _counts(spark, aa=3, bb=1), ["word"], "last_seen"), 1)
    assert {r.word: r["count"] for r in table.read(spark).collect()} == {"#aa": 5, "#bb": 1}


# Deliberately malformed bodies, made up for the test.
@pytest.mark.parametrize("body", ["{} {}", "{}}", "{} junk }", "{}, {}", "{}] {}", "[{}]", "{}]", "null", ""])
def test_only_one_json_object_is_a_post(spark, body):
    good = '{"user": "u", "text": "#aa", "timestamp": "2024-01-01 00:00:00"}'
    raw = spark.createDataFrame([(0, 1, body.replace("{}", good).encode()), (0, 2, f" {good}\n".encode())],
                                "partition int, offset long, value binary")
    assert [r.offset for r in decode_posts(raw).collect()] == [2]
    assert [(r.offset, r.reason) for r in invalid_messages(raw).collect()] == [(1, "bad_json")]


def test_report_times_are_utc_in_any_session(spark):
    trends = spark.sql("SELECT '#aa' AS word, 3L AS count, 1 AS rank, timestamp_micros(1741487400500000) AS last_seen")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for report in (reports.trends_report, reports.all_hashtags_report):
            assert json.loads(report(trends).first().json)[0]["last_seen"] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reports_by_hand(spark):
    assert json.loads(reports.analytics_report(_counts(spark, aa=3, bb=1).select("word", "count")).first().json)["total_mentions"] == 4
    hourly = spark.createDataFrame([(5, "#aa", 2), (7, "#aa", 9)], "hour int, word string, count bigint")
    found = json.loads(reports.peak_hours_report(hourly).first().json)
    assert (found["peak_hour"], found["peak_count"]) == (7, 9)
    windows = spark.createDataFrame([("#aa", dt.datetime(2024, 1, 1, 0, m), dt.datetime(2024, 1, 1, 0, m + 1), n)
                                     for m, n in ((0, 2), (1, 6))],
                                    "word string, window_start timestamp, window_end timestamp, window_count bigint")
    assert json.loads(reports.velocity_report(windows).first().json)["data"] == [
        {"word": "#aa", "current": 6, "previous": 2, "pct_change": 200.0}]


def test_components_refuse_to_stop_early(spark):
    chain = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_expiry_counts_hours_across_clock_changes(spark):
    # New York moved its clocks on 9 March 2025, within the fortnight.
    rows = spark.sql("SELECT timestamp_micros(1742000000000000 - 14 * 86400000000 - x) AS last_seen, x FROM VALUES (0L), (1L) AS t(x)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        as_of = F.timestamp_micros(F.lit(1742000000000000))
        assert [r.x for r in expire_stale(rows, "last_seen", as_of, "14 days").collect()] == [0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
