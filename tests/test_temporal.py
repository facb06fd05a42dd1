"""Windows, hours, velocity and the watch-list series against hand results and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import extract, temporal as T
from tagpulse.plans.load import mention_rows
from tagpulse.session import materialize
from tests.fixtures import edge_posts
from tests.oracle import data_dir


def _tea(rows, col):
    return [r[col] for r in sorted((r for r in rows if r.word == "#tea"), key=lambda r: r.window_start)]


def test_windows_for_one_tag(spark):
    w = T.window_counts(extract.mentions(edge_posts(spark)))
    rows = w.collect()
    tea = sorted((r for r in rows if r.word == "#tea"), key=lambda r: r.window_start)
    # Post 6's "#tea" follows a newline inside its token, so it is no tag.
    assert [r.window_start.strftime("%H:%M:%S") for r in tea] == ["09:59:30", "10:00:00", "10:00:30", "10:01:00"]
    assert [r.window_count for r in tea] == [3, 4, 2, 1]
    assert sum(r.window_count for r in rows) == 2 * 12


def test_velocity_baselines(spark):
    w = T.window_counts(extract.mentions(edge_posts(spark)))
    assert _tea(T.velocity_previous(w).collect(), "pct_change") == [100.0, 33.3, -50.0, -50.0]
    assert _tea(T.velocity_anchored(w).collect(), "pct_change") == [50.0, 100.0, 0.0, -50.0]


def test_hour_profile_and_peak(spark):
    hourly = T.hourly_counts(extract.mentions(edge_posts(spark)))
    profile = {r.hour: r.total for r in T.hour_profile(T.hour_totals(hourly)).collect()}
    assert len(profile) == 24 and profile[10] == 11 and profile[23] == 1 and sum(profile.values()) == 12
    peak = T.peak_hours(T.hour_profile(T.hour_totals(hourly))).first()
    assert (peak.peak_hour, peak.peak_count, len(peak.hour_chart)) == (10, 11, 24)


def test_peak_ties_to_smaller_hour_and_empty(spark):
    totals = spark.createDataFrame([(5, 3), (2, 3)], "hour int, total long")
    assert T.peak_hours(T.hour_profile(totals)).first().peak_hour == 2
    empty = spark.createDataFrame([], "hour int, total long")
    assert T.peak_hours(T.hour_profile(empty)).count() == 0


def test_watchlist_series_matches_brute_force(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, 12, 0, 0)
    words = [f"#w{i}" for i in range(30)]
    rows = [(rng.choice(words[: rng.randint(1, 30)]), start + dt.timedelta(seconds=rng.uniform(0, 120)))
            for _ in range(600)]
    mentions = spark.createDataFrame(rows, "word string, event_time timestamp")
    watch = spark.createDataFrame([("#w0",), ("#w5",), ("#w29",), ("#none",), ("#w0",)], "tag string")
    got = {(r.tick, r.word): r["count"] for r in T.watchlist_series(mentions, watch).collect()}
    newest = max(t for _, t in rows)
    epoch = dt.datetime(1970, 1, 1)
    end_s = (int((newest - epoch).total_seconds()) // 5 + 1) * 5
    want = {}
    for i in range(11):
        tick = epoch + dt.timedelta(seconds=end_s - 5 * (10 - i))
        cum = {}
        for w, t in rows:
            if t < tick:
                cum[w] = cum.get(w, 0) + 1
        top = dict(sorted(cum.items(), key=lambda x: (-x[1], x[0]))[:10])
        for w in ("#w0", "#w5", "#w29", "#none"):
            want[(tick, w)] = top.get(w, 0)
    assert got == want


def test_ingest_rate_fills_thirteen_intervals(spark):
    base = dt.datetime(2024, 1, 1, 0, 1, 0)
    times = [base + dt.timedelta(seconds=s) for s in (0, 1, 4.9, 5, 59.999, -3)]
    msgs = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    rows = sorted(T.ingest_rate(msgs).collect(), key=lambda r: r.window_start)
    assert len(rows) == 13
    assert rows[-1].window_start == base + dt.timedelta(seconds=55) and rows[-1].records == 1
    assert rows[0].window_start == base - dt.timedelta(seconds=5) and rows[0].records == 1
    assert rows[1].records == 3 and rows[1].per_second == 0.6


def test_velocity_dispatch(spark):
    w = T.window_counts(extract.mentions(edge_posts(spark)))
    assert T.velocity(w, "anchored").count() == T.velocity_anchored(w).count()
    import pytest
    with pytest.raises(ValueError):
        T.velocity(w, "weekly")


def test_forecast_by_brute_force(spark):
    start, rng = dt.datetime(2024, 1, 1), random.Random(5)
    slots = {w: [rng.randrange(4) for _ in range(60)] for w in ("#aa", "#bb", "#cc")}
    slots["#cc"][-1] = 30  # a burst
    rows = [(w, start + dt.timedelta(hours=h, minutes=rng.randrange(60))) for w, ns in slots.items() for h, n in enumerate(ns) for _ in range(n)]
    rows.append(("#dd", None))
    found = {r.word: r for r in T.forecast_counts(spark.createDataFrame(rows, "word string, event_time timestamp")).collect()}
    totals = [sum(ns[h] for ns in slots.values()) for h in range(60)]
    usual = [(sum(totals[t::24]) + sum(totals) / 60) / (len(totals[t::24]) + 1) for t in range(24)]
    weights = [0.5 ** ((59 - h) / 24) for h in range(60)]
    seen = sum(w * usual[h % 24] for h, w in enumerate(weights))
    for word in ("#aa", "#bb"):
        rate = sum(w * n for w, n in zip(weights, slots[word])) / seen
        assert found[word].expected == pytest.approx(rate * usual[60 % 24])
    assert (found["#cc"].current, found["#cc"].expected) == (30, 30.0) and len(found) == 3
    assert {r.window_start for r in found.values()} == {start + dt.timedelta(hours=60)}
    assert T.forecast_counts(spark.createDataFrame([("#dd", None)], "word string, event_time timestamp")).count() == 0


def test_forecast_beats_repeating_the_newest_count(spark):
    mentions = materialize(mention_rows(spark, data_dir("sf0.1")).where("event_time IS NOT NULL"))
    ours = repeated = 0
    for cut in (dt.datetime(2025, 6, 18, 5), dt.datetime(2025, 6, 21, 11), dt.datetime(2025, 6, 24, 17), dt.datetime(2025, 6, 26, 20)):
        next_hour = F.col("event_time").between(cut, cut + dt.timedelta(hours=1, microseconds=-1))
        actual = mentions.where(next_hour).groupBy("word").count()
        both = T.forecast_counts(mentions.where(F.col("event_time") < cut)).join(actual, "word", "full").na.fill(0)
        row = both.agg(F.sum(F.pow(F.col("expected") - F.col("count"), 2)), F.sum(F.pow(F.col("current") - F.col("count"), 2))).first()
        ours, repeated = ours + row[0], repeated + row[1]
    assert ours < repeated
