"""Jobs over the stored result tables: merges of new posts, expiry, JSON reports.

A merge writes its result as version ``batch_id`` of a table under the
session's checkpoint folder, computed from the newest older version (or the
given store for the first batch), and returns what was written.  Rerunning a
batch rebuilds the same version from the same base, so it changes nothing,
and readers never see a half-written version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import counts as C, merge, pairs, reports, temporal
from tagpulse.plans.load import POSTS_SQL, mention_rows, posts
from tagpulse.session import work_dir
from tagpulse.sources import stores
from tagpulse.sources.results import VersionedTable
from tagpulse.sources.stores import read_table, table_path


def _merged(spark, data_dir, store_name, job, batch_id, seed, build):
    table = VersionedTable(work_dir(spark, job, table_path(data_dir, store_name),
                                    table_path(data_dir, "post_messages"), run="merges"))
    base_version = table.latest_before(spark, batch_id)
    base = table.read(spark, base_version) if base_version is not None else seed()
    table.write(build(base), batch_id)
    return table.read(spark, batch_id)


def merge_trend_counts(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Stored trends plus this batch's tag counts; rank recomputed over the sums."""
    delta = C.tag_activity(mention_rows(spark, data_dir))
    return _merged(spark, data_dir, "trend_store", "trends", batch_id,
                   lambda: stores.trend_counts(read_table(spark, data_dir, "trend_store")),
                   lambda base: merge.merge_trends(base, delta))


def merge_hourly_counts(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Stored hour-of-day counts plus this batch's."""
    delta = temporal.hourly_activity(mention_rows(spark, data_dir))
    return _merged(spark, data_dir, "hourly_store", "hourly_stats", batch_id,
                   lambda: stores.hourly_rows(read_table(spark, data_dir, "hourly_store")),
                   lambda base: merge.merge_add(base, delta, ["hour", "word"], "last_updated")
                   .select("hour", "word", "count", "last_updated"))


def merge_pair_counts(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Stored pair counts plus this batch's, with the latest post time per pair."""
    delta = pairs.pair_activity(pairs.tag_pairs(posts(spark, data_dir), key=(), keep=("event_time",)))
    return _merged(spark, data_dir, "pair_store", "cooccurrence", batch_id,
                   lambda: stores.pair_rows(read_table(spark, data_dir, "pair_store")),
                   lambda base: merge.merge_add(base, delta, ["tag_a", "tag_b"], "last_seen")
                   .select("tag_a", "tag_b", "count", "last_seen"))


def merge_window_counts(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Stored windows with this batch's counts replacing the stored ones per key."""
    delta = temporal.window_counts(mention_rows(spark, data_dir))
    keys, values = ["word", "window_start"], ["window_end", "window_count"]
    return _merged(spark, data_dir, "window_store", "trending_windows", batch_id,
                   lambda: stores.window_rows(read_table(spark, data_dir, "window_store")),
                   lambda base: merge.merge_set(base, delta, keys, values))


def expire_stale_tags(spark: SparkSession, data_dir: str, as_of=None, ttl: str = "14 days") -> DataFrame:
    """Stored tags refreshed within ``ttl`` before ``as_of``.

    ``as_of`` defaults to the newest refresh in the store itself, so the
    result depends only on the data.
    """
    store = read_table(spark, data_dir, "trend_store").select("word", "count", "rank", "last_seen")
    cutoff = (F.lit(as_of).cast("timestamp") if as_of is not None
              else store.agg(F.max("last_seen")).scalar())
    return merge.expire_stale(store, "last_seen", cutoff, ttl)


def export_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trends_report(read_table(spark, data_dir, "trend_store"))


def export_all_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_hashtags_report(read_table(spark, data_dir, "trend_store"))


def export_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.analytics_report(read_table(spark, data_dir, "trend_store").select("word", "count"))


def export_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.velocity_report(stores.window_rows(read_table(spark, data_dir, "window_store")))


def export_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hours_report(read_table(spark, data_dir, "hourly_store"))


def export_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cooccurrence_report(read_table(spark, data_dir, "pair_store"))


# Reference SQL for the jobs above (DuckDB over the same tables).
MERGE_TREND_COUNTS_SQL = POSTS_SQL + """
, delta AS (SELECT word, count(*) AS "count", max(event_time) AS last_seen FROM mentions GROUP BY word)
, both_sides AS (
  SELECT word, "count", timezone('UTC', last_seen) AS last_seen FROM (SELECT DISTINCT * FROM trend_store)
  UNION ALL SELECT word, "count", last_seen FROM delta
), merged AS (
  SELECT word, CAST(sum("count") AS BIGINT) AS "count", max(last_seen) AS last_seen FROM both_sides GROUP BY word
)
SELECT word, "count", CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS rank, last_seen
FROM merged
"""

MERGE_HOURLY_COUNTS_SQL = POSTS_SQL + """
, delta AS (
  SELECT CAST(hour(event_time) AS INTEGER) AS hour, word, count(*) AS "count", max(event_time) AS last_updated
  FROM mentions WHERE event_time IS NOT NULL GROUP BY 1, 2
), both_sides AS (
  SELECT hour, word, "count", timezone('UTC', last_updated) AS last_updated FROM (SELECT DISTINCT * FROM hourly_store)
  UNION ALL SELECT hour, word, "count", last_updated FROM delta
)
SELECT hour, word, CAST(sum("count") AS BIGINT) AS "count", max(last_updated) AS last_updated
FROM both_sides GROUP BY hour, word
"""

MERGE_PAIR_COUNTS_SQL = POSTS_SQL + """
, post_words AS (SELECT DISTINCT "partition", "offset", word, event_time FROM mentions)
, delta AS (
  SELECT a.word AS tag_a, b.word AS tag_b, count(*) AS "count", max(a.event_time) AS last_seen
  FROM post_words a JOIN post_words b
    ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.word < b.word
  GROUP BY 1, 2
), both_sides AS (
  SELECT tag_a, tag_b, "count", timezone('UTC', last_seen) AS last_seen FROM (SELECT DISTINCT * FROM pair_store)
  UNION ALL SELECT tag_a, tag_b, "count", last_seen FROM delta
)
SELECT tag_a, tag_b, CAST(sum("count") AS BIGINT) AS "count", max(last_seen) AS last_seen
FROM both_sides GROUP BY tag_a, tag_b
"""

MERGE_WINDOW_COUNTS_SQL = POSTS_SQL + """
, delta AS (
  SELECT word, make_timestamp((epoch_us(event_time) // 30000000 - i) * 30000000) AS window_start,
         CAST(count(*) AS BIGINT) AS window_count
  FROM mentions, range(2) r(i) WHERE event_time IS NOT NULL GROUP BY 1, 2
), stored AS (
  SELECT DISTINCT word, CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
         window_count FROM window_store
)
SELECT word, window_start, window_start + INTERVAL 60 SECOND AS window_end, window_count FROM delta
UNION ALL
SELECT s.word, s.window_start, s.window_end, s.window_count FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.word = s.word AND d.window_start = s.window_start)
"""

EXPIRE_STALE_TAGS_SQL = """
SELECT word, "count", rank, timezone('UTC', last_seen) AS last_seen FROM trend_store
WHERE last_seen >= (SELECT max(last_seen) FROM trend_store) - INTERVAL 14 DAY
"""
