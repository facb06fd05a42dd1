"""JSON reports over result tables, one row holding one JSON document.

Lists are ordered inside the row by sorting structs whose first fields are the
sort keys; the reports read at most the top ten rows, except the full tag list,
whose size is that of the stored vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import utc_text
from tagpulse.operators import counts as C, temporal


def _json_array(df: DataFrame, sort_keys: list, fields: list) -> DataFrame:
    items = F.array_sort(F.collect_list(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
                                                 F.struct(*fields).alias("o"))))
    return df.agg(F.to_json(F.transform(items, lambda x: x["o"])).alias("json"))


def trends_report(trends: DataFrame, k: int = 10) -> DataFrame:
    """JSON array of the k leading stored tags {word, count, rank, last_seen}; stored rank kept."""
    top = trends.orderBy(F.col("count").desc(), "word").limit(k)
    return _json_array(top, [-F.col("count"), F.col("word")],
                       ["word", "count", "rank", utc_text(F.col("last_seen")).alias("last_seen")])


def all_hashtags_report(trends: DataFrame) -> DataFrame:
    """JSON array of every stored tag {word, count, rank, tier, last_seen}, rank recomputed."""
    ranked = C.rank_tags(trends.select("word", "count", "last_seen"))
    largest = trends.agg(F.max("count").alias("_max"))
    rows = ranked.crossJoin(F.broadcast(largest)).withColumn("tier", C.tier(F.col("count"), F.col("_max")))
    return _json_array(rows, [F.col("rank")],
                       ["word", "count", "rank", "tier", utc_text(F.col("last_seen")).alias("last_seen")])


def analytics_report(counts: DataFrame) -> DataFrame:
    """JSON object with the summary fields; ``{}`` when there are no tags."""
    summary = C.analytics_summary(counts)
    doc = summary.select(F.to_json(F.struct(*summary.columns)).alias("json"))
    return doc.unionByName(counts.sparkSession.range(1).select(F.lit("{}").alias("json"))).agg(
        F.max_by("json", F.col("json") != F.lit("{}")).alias("json"))


def velocity_report(windows: DataFrame, k: int = 10) -> DataFrame:
    """``{"data": [{word, current, previous, pct_change}, ...]}`` in fastest-rising order."""
    rising = temporal.fastest_rising(temporal.velocity_previous(windows), k)
    items = F.array_sort(F.collect_list(F.struct("position", F.struct("word", "current", "previous",
                                                                      "pct_change").alias("o"))))
    return rising.agg(F.to_json(F.struct(F.transform(items, lambda x: x["o"]).alias("data"))).alias("json"))


def peak_hours_report(hourly: DataFrame) -> DataFrame:
    """``{peak_hour, peak_count, hour_chart}`` from stored hourly counts; ``{}`` when empty."""
    peak = temporal.peak_hours(temporal.hour_profile(temporal.hour_totals(hourly)))
    doc = peak.select(F.to_json(F.struct("peak_hour", "peak_count", "hour_chart")).alias("json"))
    return doc.unionByName(hourly.sparkSession.range(1).select(F.lit("{}").alias("json"))).agg(
        F.max_by("json", F.col("json") != F.lit("{}")).alias("json"))


def cooccurrence_report(pairs: DataFrame, k: int = 10) -> DataFrame:
    """``{"pairs": [{tag_a, tag_b, count}, ...]}`` for the k most frequent pairs."""
    top = pairs.orderBy(F.col("count").desc(), "tag_a", "tag_b").limit(k)
    items = F.array_sort(F.collect_list(F.struct(-F.col("count"), F.col("tag_a"), F.col("tag_b"),
                                                 F.struct("tag_a", "tag_b", "count").alias("o"))))
    return top.agg(F.to_json(F.struct(F.transform(items, lambda x: x["o"]).alias("pairs"))).alias("json"))
