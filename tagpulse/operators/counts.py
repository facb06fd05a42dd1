"""Per-tag counts and the statistics of their distribution.

The per-tag aggregate is a hash aggregate with map-side combine, so a hot tag
costs one partial row per task.  Quantiles and the median read positions off
the histogram of count values, whose size is at most sqrt(2 * mentions)
(distinct counts c_1 < c_2 < ... sum to at most the mention total), so the one
ordered pass over it is bounded no matter how large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.ranking import global_row_number
from tagpulse.session import materialize


def shared(df: DataFrame) -> DataFrame:
    """Write a small per-tag table once for operators that read it several times.

    Spark does not always reuse a subplan that several branches of one query
    share, and each miss would decode the raw posts again; one write of the
    vocabulary-sized table costs far less than another pass over the input.
    """
    return materialize(df, "tags")


def by_count_desc():
    """Count descending, then word ascending: a total order on tags."""
    return (F.col("count").desc(), F.col("word").asc())


def by_count_asc():
    return (F.col("count").asc(), F.col("word").asc())


def tag_counts(mention_rows: DataFrame) -> DataFrame:
    """(word, count): mentions per tag, repeats and replays included."""
    return mention_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tag_activity(mention_rows: DataFrame) -> DataFrame:
    """(word, count, last_seen): counts plus the latest non-null mention time."""
    return mention_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                            F.max("event_time").alias("last_seen"))


def rank_tags(counts: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based position by count descending, then word ascending."""
    return global_row_number(counts, by_count_desc(), "rank")


def top_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used tags (top-k per task, then merged)."""
    return counts.orderBy(*by_count_desc()).limit(k)


def bottom_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k least used tags, ascending."""
    return counts.orderBy(*by_count_asc()).limit(k)


def _totals() -> list[Column]:
    total, n = F.sum("count"), F.count(F.lit(1))
    return [F.coalesce(total, F.lit(0)).cast("long").alias("total_mentions"), n.cast("long").alias("unique_hashtags"),
            F.when(n > 0, F.round(total / n, 2)).otherwise(F.lit(0.0)).alias("avg_count")]


def _deviation() -> Column:
    spread = F.round(F.stddev_pop(F.col("count").cast("double")), 2)
    return F.when(F.count(F.lit(1)) >= 2, spread).otherwise(F.lit(0.0)).alias("std_dev")


def count_totals(counts: DataFrame) -> DataFrame:
    """One row: total_mentions, unique_hashtags, avg_count (2 decimals; 0s when empty)."""
    return counts.agg(*_totals())


def count_stddev(counts: DataFrame) -> DataFrame:
    """One row: population deviation of the counts, 2 decimals; 0.0 below two tags."""
    return counts.agg(_deviation())


def count_histogram(counts: DataFrame) -> DataFrame:
    """(count, tags, upto): how many tags have each count, and how many have at most it."""
    hist = counts.groupBy("count").agg(F.count(F.lit(1)).alias("tags"))
    upto = Window.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("upto", F.sum("tags").over(upto))


def _value_at(hist: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """One row holding, for each named 1-based ascending position, the count there.

    ``n`` (the number of tags) comes from the same ordered pass over the
    histogram, so the input is read once.
    """
    with_n = hist.withColumn("n", F.sum("tags").over(Window.partitionBy()))
    targets = with_n.select("count", "upto", "n", *[p.alias(name) for name, p in positions.items()])
    aggs = [F.min(F.when(F.col("upto") >= F.col(name), F.col("count"))).alias(name)
            for name in positions]
    return targets.agg(F.max("n").alias("n"), *aggs)


def _quartile_positions() -> dict[str, Column]:
    n = F.col("n")
    return {"p25": F.greatest(F.lit(1), F.floor(n * 0.25)), "p75": F.greatest(F.lit(1), F.floor(n * 0.75))}


def _middle_positions() -> dict[str, Column]:
    n = F.col("n")
    return {"lo": F.floor((n + 1) / 2), "hi": F.floor(n / 2) + 1}


def _quartiles() -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("p25", "p75")]


def _median() -> Column:
    middle = F.when(F.col("n") % 2 == 1, F.col("lo").cast("double")).otherwise((F.col("lo") + F.col("hi")) / 2.0)
    return F.coalesce(middle, F.lit(0.0)).alias("median")


def count_quartiles(counts: DataFrame) -> DataFrame:
    """One row: p25, p75 = count at ascending position max(1, floor(n * q)); 0s when empty."""
    return _value_at(count_histogram(counts), _quartile_positions()).select(*_quartiles())


def count_median(counts: DataFrame) -> DataFrame:
    """One row: exact median of the counts (mean of the middle two when even); 0.0 when empty."""
    return _value_at(count_histogram(counts), _middle_positions()).select(_median())


def _tag(word, count):
    return F.struct(word.alias("word"), count.cast("long").alias("count"))


def _extremes() -> list[Column]:
    tag = _tag(F.col("word"), F.col("count"))
    return [F.min_by(tag, F.struct(-F.col("count"), F.col("word"))).alias("most_popular"),
            F.min_by(tag, F.struct(F.col("count"), F.col("word"))).alias("least_popular")]


def extreme_tags(counts: DataFrame) -> DataFrame:
    """One row: most_popular and least_popular {word, count}, ties to the smaller word."""
    agg = counts.agg(*_extremes(), F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("n") > 0).select("most_popular", "least_popular")


def ranked_list(counts: DataFrame, descending: bool, k: int, name: str) -> DataFrame:
    """One row: column ``name`` = array of the first k {word, count}, in list order."""
    order = by_count_desc() if descending else by_count_asc()
    first = counts.orderBy(*order).limit(k)
    key = -F.col("count") if descending else F.col("count")
    items = F.array_sort(F.collect_list(F.struct(key.alias("k"), F.col("word"),
                                                 F.col("count").cast("long").alias("c"))))
    as_tags = F.transform(items, lambda x: F.struct(x["word"].alias("word"), x["c"].alias("count")))
    return first.agg(as_tags.alias(name))


#: Columns of the summary.
SUMMARY = ("total_mentions", "unique_hashtags", "avg_count", "std_dev", "median", "p25", "p75",
           "most_popular", "least_popular", "top5", "bottom5")


def analytics_summary(counts: DataFrame) -> DataFrame:
    """One row joining totals, deviation, median, quartiles, extremes, top5, bottom5.

    One aggregate gives totals, deviation and extremes, one histogram the
    median and quartiles.  Each part has one row, so the cross joins multiply
    nothing.  No row when there are no tags.
    """
    counts = shared(counts)
    positions = _value_at(count_histogram(counts), _middle_positions() | _quartile_positions())
    out = (counts.agg(*_totals(), _deviation(), *_extremes())
           .crossJoin(positions.select(_median(), *_quartiles()))
           .crossJoin(ranked_list(counts, True, 5, "top5")).crossJoin(ranked_list(counts, False, 5, "bottom5")))
    return out.where(F.col("unique_hashtags") > 0).select(*SUMMARY)


def summary_by(counts: DataFrame, group: str) -> DataFrame:
    """`analytics_summary` of each group, and ``tags``: its rows (word, count, last_seen) in order of rank.

    A group's tags meet in one row, so this is for results that hold them all anyway.
    """
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("k"), "word", "count", "last_seen")))
    rows = counts.groupBy(group).agg(ranked.alias("tags"), F.count(F.lit(1)).alias("n"), *_totals(), _deviation(), *_extremes())
    rising = F.sort_array(F.transform("tags", lambda x: F.struct(x["count"].alias("count"), x["word"].alias("word"))))
    rows = rows.withColumn("_rising", rising)
    at = {name: F.get("_rising", (p - 1).cast("int"))["count"].alias(name)
          for name, p in (_middle_positions() | _quartile_positions()).items()}

    def first(items: str) -> Column:
        return F.transform(F.slice(items, 1, 5), lambda x: _tag(x["word"], x["count"]))

    return (rows.select("*", *at.values())
            .select(group, "tags", *[c for c in SUMMARY if c in rows.columns], _median(), *_quartiles(),
                    first("tags").alias("top5"), first("_rising").alias("bottom5")))


def summary_relative_counts(summary: DataFrame) -> DataFrame:
    """One row per entry of top5 and bottom5: its count as a whole percent of its list's first."""
    def entries(list_name):
        arr = F.col(list_name)
        return summary.select(F.lit(list_name).alias("list"),
                              F.posexplode(arr).alias("p", "e"), arr[0]["count"].alias("first"))
    rows = entries("top5").unionByName(entries("bottom5"))
    pct = F.round(F.col("e.count") * 100.0 / F.col("first"), 0).cast("int")
    return rows.select("list", (F.col("p") + 1).cast("int").alias("position"),
                       F.col("e.word").alias("word"), F.col("e.count").alias("count"),
                       pct.alias("relative_pct"))


def tag_share(counts: DataFrame, k: int = 10, show: int = 6) -> DataFrame:
    """Whole-percent share of each of the top k within their own total; first ``show``."""
    top = top_tags(counts, k)
    w = Window.orderBy(*by_count_desc())  # over at most k rows
    total = F.sum("count").over(Window.partitionBy())
    return (top.select("word", "count", F.row_number().over(w).alias("position"),
                       F.round(F.col("count") * 100.0 / total, 0).cast("int").alias("share_pct"))
            .where(F.col("position") <= show)
            .select(F.col("position").cast("int"), "word", "count", "share_pct"))


def tier(count, largest, mid: float = 0.33, hot: float = 0.66):
    """HOT at ``hot`` of the largest count or more, MID at ``mid`` or more, else LOW.

    Compared exactly in decimal, so 0.66 * M is not rounded through a double.
    """
    c = count.cast("decimal(38,0)")
    m = largest.cast("decimal(38,0)")
    return (F.when(c >= m * F.lit(hot).cast("decimal(10,8)"), F.lit("HOT"))
            .when(c >= m * F.lit(mid).cast("decimal(10,8)"), F.lit("MID"))
            .otherwise(F.lit("LOW")))


def tag_tiers(counts: DataFrame, mid: float = 0.33, hot: float = 0.66) -> DataFrame:
    """(word, count, tier) for every tag, relative to the largest count."""
    counts = shared(counts)
    largest = counts.agg(F.max("count").alias("_max"))
    return (counts.crossJoin(F.broadcast(largest))
            .select("word", "count", tier(F.col("count"), F.col("_max"), mid, hot).alias("tier")))


def watchlist_counts(counts: DataFrame, watch: DataFrame, k: int = 10) -> DataFrame:
    """Each distinct watched tag with its count in the top k, else 0."""
    top = top_tags(counts, k)
    wanted = watch.select(F.col("tag").alias("word")).distinct()
    return (wanted.join(F.broadcast(top), "word", "left")
            .select("word", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def tag_profile(mention_rows: DataFrame) -> DataFrame:
    """Per tag: count, rank, share of all mentions, tier, first/last seen, busiest UTC hour.

    One shuffle of the mentions, keyed by (word, hour); everything after it
    works on at most 25 rows per tag.
    """
    from tagpulse.functions.time import utc_hour
    by_hour = (mention_rows.groupBy("word", utc_hour(F.col("event_time")).alias("hour"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"),
                    F.max("event_time").alias("last")))
    peak_key = F.when(F.col("hour").isNotNull(), F.struct(F.col("n"), -F.col("hour")))
    per_tag = by_hour.groupBy("word").agg(
        F.sum("n").alias("count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.max_by("hour", peak_key).alias("peak_hour"))
    per_tag = shared(per_tag)
    totals = per_tag.agg(F.sum("count").alias("_all"), F.max("count").alias("_max"))
    ranked = rank_tags(per_tag)
    return (ranked.crossJoin(F.broadcast(totals)).select(
        "word", F.col("count").cast("long").alias("count"), "rank",
        (F.col("count") * 100.0 / F.col("_all")).alias("share_pct"),
        tier(F.col("count"), F.col("_max")).alias("tier"),
        "first_seen", "last_seen", F.col("peak_hour").cast("int").alias("peak_hour")))
