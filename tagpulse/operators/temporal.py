"""Time-keyed operators: sliding windows, hour-of-day profile, velocity, rates.

Windows are epoch-aligned and half-open; hours are UTC hours of day.  Mentions
without a time are left out of every time-keyed result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.time import duration_seconds, utc_hour
from tagpulse.operators.ranking import top_k_per_group
from tagpulse.session import materialize


def window_counts(mention_rows: DataFrame, size: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """(word, window_start, window_end, window_count) per tag per sliding window."""
    return window_activity(mention_rows, size, slide).drop("last_seen")


def window_activity(mention_rows: DataFrame, size: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Window counts plus ``last_seen``, the latest mention in the window.

    Each timed mention falls in size/slide windows.  Partial aggregation runs
    before the shuffle, so a bursting tag costs one row per window per task.
    """
    timed = mention_rows.where(F.col("event_time").isNotNull())
    return (timed.groupBy(F.window("event_time", size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("window_count"), F.max("event_time").alias("last_seen"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "window_count", "last_seen"))


def tag_bursts(windows: DataFrame, multiple: float = 3, min_count: int = 5) -> DataFrame:
    """(word, window_start, window_count, trailing_avg) of windows far above the tag's own average.

    The average runs over the 2,880 windows that start from 24 hours to 30
    seconds earlier; windows without mentions count as 0.  A tag's windows meet
    in one task, and the time span bounds their number.
    """
    day = Window.partitionBy("word").orderBy(F.unix_seconds("window_start")).rangeBetween(-86_400, -30)
    earlier = F.coalesce(F.sum("window_count").over(day), F.lit(0))
    return (windows.withColumn("_sum", earlier)
            .where((F.col("window_count") >= min_count) & (F.col("window_count") * 2880 > F.col("_sum") * multiple))
            .select("word", "window_start", "window_count", (F.col("_sum") / 2880).alias("trailing_avg")))


def forecast_counts(mention_rows: DataFrame, window: str = "1 hour", half_life: str = "1 day",
                    history: str = "28 days", deviations: float = 3) -> DataFrame:
    """(word, window_start, current, expected): each tag's likely mentions in the window after the newest one.

    A tag's rate is its mentions over those usual for all tags at the same times
    of day, where older windows weigh less by ``half_life`` and windows without
    mentions count too.  The rate times what is usual in the next window is
    ``expected``.  But a tag whose count in the newest window, ``current``, is more
    than ``deviations`` standard deviations above its rate is bursting, and is
    expected to go on as it is.  Tags not mentioned within ``history`` have no row.
    """
    step, day = duration_seconds(window), duration_seconds("1 day")
    half, span = duration_seconds(half_life) / step, duration_seconds(history) // step
    spark = mention_rows.sparkSession
    counts = materialize(
        mention_rows.where(F.col("event_time").isNotNull())
        .groupBy("word", F.floor(F.unix_micros("event_time") / (step * 1_000_000)).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n")), "slots")
    oldest, newest = counts.agg(F.min("slot"), F.max("slot")).first()
    if newest is None:
        return spark.createDataFrame([], "word string, window_start timestamp, current bigint, expected double")
    first = max(oldest, newest - span + 1)
    recent = counts.where(F.col("slot") >= first)
    time_of_day = F.pmod(F.col("slot") * step, F.lit(day)).alias("time")
    weight = F.pow(F.lit(0.5), (newest - F.col("slot")) / half)
    # What is usual at each time of day, drawn towards the mean so that times not seen yet aren't 0.
    slots = spark.range(first, newest + 2).select(F.col("id").alias("slot")).select("slot", time_of_day)
    days = slots.groupBy("time").agg(F.count(F.when(F.col("slot") <= newest, 1)).alias("days"))
    mean = recent.agg((F.sum("n") / (newest - first + 1)).alias("mean"))
    usual = (days.join(recent.groupBy(time_of_day).agg(F.sum("n").alias("n")), "time", "left").crossJoin(mean)
             .select("time", ((F.coalesce("n", F.lit(0)) + F.col("mean")) / (F.col("days") + 1)).alias("usual")))
    totals = slots.join(usual, "time").agg(F.sum(F.when(F.col("slot") <= newest, F.col("usual") * weight)).alias("_seen"),
                                           F.max(F.when(F.col("slot") == newest, F.col("usual"))).alias("_now"),
                                           F.max(F.when(F.col("slot") > newest, F.col("usual"))).alias("_next"))
    tags = recent.groupBy("word").agg(F.sum(F.col("n") * weight).alias("_n"),
                                      F.sum(F.when(F.col("slot") == newest, F.col("n")).otherwise(0)).alias("current"))
    rate = F.col("_n") / F.col("_seen")
    usual_now = rate * F.col("_now")
    bursting = F.col("current") > usual_now + deviations * F.sqrt(usual_now + 1)
    return tags.crossJoin(F.broadcast(totals)).select(
        "word", F.timestamp_micros(F.lit((newest + 1) * step * 1_000_000)).alias("window_start"), "current",
        F.when(bursting, F.col("current").cast("double")).otherwise(rate * F.col("_next")).alias("expected"))


def hourly_counts(mention_rows: DataFrame) -> DataFrame:
    """(hour, word, count): mentions per tag per UTC hour of day, days folded."""
    timed = mention_rows.where(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_hour(F.col("event_time")).alias("hour"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_activity(mention_rows: DataFrame) -> DataFrame:
    """(hour, word, count, last_updated): hourly counts plus the latest mention time."""
    timed = mention_rows.where(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_hour(F.col("event_time")).alias("hour"), "word")
            .agg(F.count(F.lit(1)).alias("count"), F.max("event_time").alias("last_updated")))


def hour_totals(hourly: DataFrame) -> DataFrame:
    """(hour, total) for hours holding at least one mention."""
    return hourly.groupBy("hour").agg(F.sum("count").cast("long").alias("total"))


def hour_profile(totals: DataFrame) -> DataFrame:
    """Exactly 24 rows (hour, total) with zeros for empty hours."""
    hours = totals.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(F.broadcast(totals), "hour", "left")
            .select("hour", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))


def peak_hours(profile: DataFrame) -> DataFrame:
    """One row: peak_hour (ties to the smaller hour), peak_count, hour_chart[24].

    No row when every hour is zero.
    """
    chart = F.transform(F.array_sort(F.collect_list(F.struct("hour", "total"))), lambda x: x["total"])
    agg = profile.agg(F.min_by("hour", F.struct(-F.col("total"), F.col("hour"))).alias("peak_hour"),
                      F.max("total").alias("peak_count"), chart.alias("hour_chart"))
    return agg.where(F.col("peak_count") > 0).select(
        F.col("peak_hour").cast("int"), F.col("peak_count").cast("long"), "hour_chart")


def pct_change(current, previous):
    """Percent change to 1 decimal; 100.0 from nothing to something, else 0.0."""
    return (F.when(previous > 0, F.round((current - previous) * 100.0 / previous, 1))
            .when(current > 0, F.lit(100.0)).otherwise(F.lit(0.0)))


def velocity_previous(windows: DataFrame) -> DataFrame:
    """Each tag window against the same tag's latest earlier window with a row.

    Partitioned by tag: a tag's rows are its windows, bounded by the time span
    divided by the slide, not by the data volume.
    """
    w = Window.partitionBy("word").orderBy("window_start")
    prev = F.coalesce(F.lag("window_count").over(w), F.lit(0)).cast("long")
    return (windows.select("word", "window_start", F.col("window_count").alias("current"), prev.alias("previous"))
            .withColumn("pct_change", pct_change(F.col("current"), F.col("previous"))))


def velocity_anchored(windows: DataFrame) -> DataFrame:
    """Every window of a tag against that tag's second-newest window (0 if none).

    One pass: the second-newest count is ``nth_value`` over the tag's whole
    window partition, so no self-join re-reads the windows.
    """
    whole = (Window.partitionBy("word").orderBy(F.col("window_start").desc())
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    second = F.coalesce(F.nth_value("window_count", 2).over(whole), F.lit(0)).cast("long")
    return (windows.select("word", "window_start", F.col("window_count").alias("current"), second.alias("previous"))
            .withColumn("pct_change", pct_change(F.col("current"), F.col("previous"))))


def velocity(windows: DataFrame, baseline: str = "previous") -> DataFrame:
    """Percent change per tag window against a baseline window of the same tag.

    ``"previous"``: the tag's latest earlier window with a row (gaps skipped).
    ``"anchored"``: the tag's second-newest window, the same for all its windows.
    """
    if baseline == "previous":
        return velocity_previous(windows)
    if baseline == "anchored":
        return velocity_anchored(windows)
    raise ValueError(f"unknown baseline {baseline!r}")


def fastest_rising(velocity: DataFrame, k: int = 10) -> DataFrame:
    """The k tags with the largest change in their newest window, numbered 1..k."""
    newest = velocity.groupBy("word").agg(
        F.max_by(F.struct("window_start", "current", "previous", "pct_change"), F.col("window_start")).alias("v"))
    flat = newest.select("word", "v.*")
    order = (F.col("pct_change").desc(), F.col("current").desc(), F.col("word").asc())
    top = flat.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "window_start",
                      "current", "previous", "pct_change")


def velocity_alerts(rising: DataFrame) -> DataFrame:
    """One row with ``data``, the fastest risers in order."""
    items = F.array_sort(F.collect_list(F.struct("position", "word", "current", "previous", "pct_change")))
    return rising.agg(F.transform(items, lambda x: F.struct(*[x[c].alias(c) for c in ("word", "current", "previous", "pct_change")]))
                      .alias("data"))


def newest_windows(windows: DataFrame, k: int = 2, by: Sequence[str] = ("word",)) -> DataFrame:
    """(by..., newest): each tag's ``k`` newest windows as structs of window_start and window_count."""
    top = F.slice(F.sort_array(F.collect_list(F.struct("window_start", "window_count")), asc=False), 1, k)
    return windows.groupBy(*by).agg(top.alias("newest"))


def velocity_direction(rising: DataFrame) -> DataFrame:
    """Label each riser up/down/neu and scale |change| to the list's largest, in whole percent."""
    largest = F.greatest(F.max(F.abs("pct_change")).over(Window.partitionBy()), F.lit(1.0))
    direction = (F.when(F.col("pct_change") > 0, F.lit("up"))
                 .when(F.col("pct_change") < 0, F.lit("down")).otherwise(F.lit("neu")))
    return rising.select("position", "word", "pct_change", direction.alias("direction"),
                         F.round(F.abs("pct_change") * 100.0 / largest, 0).cast("int").alias("magnitude_pct"))


def ingest_rate(messages: DataFrame, interval: str = "5 seconds", last: int = 13,
                time_col: str = "timestamp") -> DataFrame:
    """Messages per second for the ``last`` intervals ending with the newest one.

    The newest time is found first (a one-column pass returning one value),
    then only messages inside the reported span are grouped, and the span is
    filled with zero intervals.
    """
    step_us = duration_seconds(interval) * 1_000_000
    spark = messages.sparkSession
    schema = "window_start timestamp, records bigint, per_second double"
    us = F.unix_micros(time_col)
    newest = messages.agg(F.max(us).alias("t")).first()["t"]
    if newest is None:
        return spark.createDataFrame([], schema)
    span_start = (newest // step_us) * step_us - step_us * (last - 1)
    counted = (messages.where(us >= F.lit(span_start))
               .groupBy(F.floor((us - F.lit(span_start)) / step_us).cast("int").alias("i"))
               .agg(F.count(F.lit(1)).alias("records")))
    grid = spark.range(last).select(F.col("id").cast("int").alias("i"))
    return (grid.join(counted, "i", "left")
            .select(F.timestamp_micros(F.lit(span_start) + F.col("i") * step_us).alias("window_start"),
                    F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))
            .withColumn("per_second", F.col("records") / (step_us / 1_000_000.0)))


def interval_rates(messages: DataFrame, interval: str = "5 seconds", time_col: str = "timestamp") -> DataFrame:
    """(window_start, records, per_second) for every interval holding a message."""
    step = duration_seconds(interval)
    return (messages.groupBy(F.window(time_col, interval).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), F.col("records").cast("long"),
                    (F.col("records") / float(step)).alias("per_second")))


def watchlist_series(mention_rows: DataFrame, watch: DataFrame, step: str = "5 seconds",
                     points: int = 11, k: int = 10) -> DataFrame:
    """Cumulative counts of watched tags at the last ``points`` ticks.

    Ticks end at the close of the step interval holding the newest mention.  At
    each tick a watched tag reads its count of mentions before the tick when it
    is among the k largest then (ties by word), else 0.

    The mentions are read once, to count them by tag and step interval.  The
    newest interval (a single value brought to the driver) sets the ticks; each
    interval then falls in slot 0 (before the first tick) or in the tick after
    which it counts, a slot expands to at most ``points`` ticks, and the
    per-tick top k is found in two salted rounds so no tick is ranked whole in
    one task.
    """
    step_us = duration_seconds(step) * 1_000_000
    last = points - 1
    by_interval = materialize(
        mention_rows.where(F.col("event_time").isNotNull())
        .groupBy("word", F.floor(F.unix_micros("event_time") / step_us).alias("interval"))
        .agg(F.count(F.lit(1)).alias("n")), "intervals")
    newest = by_interval.agg(F.max("interval").alias("t")).first()["t"]
    if newest is None:
        return mention_rows.sparkSession.createDataFrame([], "tick timestamp, word string, count bigint")
    first = newest + 1 - last
    first_tick = F.lit(first * step_us)
    slot = F.greatest(F.col("interval") - first + 1, F.lit(0)).cast("int")
    per_slot = by_interval.groupBy("word", slot.alias("slot")).agg(F.sum("n").alias("n"))
    cum = (per_slot.select("word", "n", F.explode(F.sequence(F.col("slot"), F.lit(last))).alias("i"))
           .groupBy("word", "i").agg(F.sum("n").alias("count")))
    top = top_k_per_group(cum, ["i"], [F.col("count").desc(), F.col("word").asc()], k, salt_col="word")
    cells = (watch.select(F.col("tag").alias("word")).distinct()
             .select("word", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i")))
    return (cells.join(top.select("word", "i", "count"), ["word", "i"], "left")
            .select(F.timestamp_micros(first_tick + F.col("i") * step_us).alias("tick"), "word",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
