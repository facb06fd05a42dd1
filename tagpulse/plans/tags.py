"""Jobs from mentions to per-tag counts, rankings and distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import approx, counts as C
from tagpulse.plans.load import POSTS_SQL, mention_rows, watch


def _counts(spark, data_dir):
    return C.tag_counts(mention_rows(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir)


def rank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rank_tags(_counts(spark, data_dir)).select("rank", "word", "count")


def all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with count, rank and last mention time."""
    return C.rank_tags(C.tag_activity(mention_rows(spark, data_dir))).select("word", "count", "rank", "last_seen")


def top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return C.top_tags(_counts(spark, data_dir), k)


def bottom_tags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return C.bottom_tags(_counts(spark, data_dir), k)


def count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.count_totals(_counts(spark, data_dir))


def count_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.count_stddev(_counts(spark, data_dir))


def count_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.count_median(_counts(spark, data_dir))


def count_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.count_quartiles(_counts(spark, data_dir))


def extreme_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extreme_tags(_counts(spark, data_dir))


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.analytics_summary(_counts(spark, data_dir))


def summary_relative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.summary_relative_counts(C.analytics_summary(_counts(spark, data_dir)))


def tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_share(_counts(spark, data_dir))


def tag_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_tiers(_counts(spark, data_dir))


def watchlist_counts(spark: SparkSession, data_dir: str, list_name: str = "dashboard") -> DataFrame:
    return C.watchlist_counts(_counts(spark, data_dir), watch(spark, data_dir, list_name))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_profile(mention_rows(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_tags(mention_rows(spark, data_dir))


def approx_count_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_count_quartiles(_counts(spark, data_dir))


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_tags(mention_rows(spark, data_dir))


# Reference SQL for the jobs above (DuckDB over the same tables).
TAG_COUNTS_SQL = POSTS_SQL + 'SELECT word, "count" FROM counts'

RANK_TAGS_SQL = POSTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS rank, word, "count" FROM counts
"""

ALL_TAGS_SQL = POSTS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS "count",
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank,
       max(event_time) AS last_seen
FROM mentions GROUP BY word
"""

TOP_TAGS_SQL = POSTS_SQL + 'SELECT word, "count" FROM counts ORDER BY "count" DESC, word LIMIT 10'

BOTTOM_TAGS_SQL = POSTS_SQL + 'SELECT word, "count" FROM counts ORDER BY "count", word LIMIT 5'

_STATS = """
, stats AS (
  SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_mentions,
         CAST(count(*) AS BIGINT) AS unique_hashtags,
         CASE WHEN count(*) > 0 THEN round(sum("count") / count(*), 2) ELSE 0.0 END AS avg_count,
         CASE WHEN count(*) >= 2 THEN round(stddev_pop("count"), 2) ELSE 0.0 END AS std_dev,
         coalesce(CAST(median("count") AS DOUBLE), 0.0) AS median,
         coalesce(list("count" ORDER BY "count")[greatest(1, CAST(floor(count(*) * 0.25) AS BIGINT))], 0) AS p25,
         coalesce(list("count" ORDER BY "count")[greatest(1, CAST(floor(count(*) * 0.75) AS BIGINT))], 0) AS p75,
         {'word': arg_min(word, ("count" * -1, word)), 'count': max("count")} AS most_popular,
         {'word': arg_min(word, ("count", word)), 'count': min("count")} AS least_popular,
         list({'word': word, 'count': "count"} ORDER BY "count" DESC, word)[1:5] AS top5,
         list({'word': word, 'count': "count"} ORDER BY "count", word)[1:5] AS bottom5
  FROM counts
)
"""

COUNT_TOTALS_SQL = POSTS_SQL + _STATS + "SELECT total_mentions, unique_hashtags, avg_count FROM stats"

COUNT_STDDEV_SQL = POSTS_SQL + _STATS + "SELECT std_dev FROM stats"

COUNT_MEDIAN_SQL = POSTS_SQL + _STATS + "SELECT median FROM stats"

COUNT_QUARTILES_SQL = POSTS_SQL + _STATS + "SELECT CAST(p25 AS BIGINT) AS p25, CAST(p75 AS BIGINT) AS p75 FROM stats"

EXTREME_TAGS_SQL = POSTS_SQL + _STATS + "SELECT most_popular, least_popular FROM stats WHERE unique_hashtags > 0"

ANALYTICS_SUMMARY_SQL = POSTS_SQL + _STATS + """
SELECT total_mentions, unique_hashtags, avg_count, std_dev, median, CAST(p25 AS BIGINT) AS p25,
       CAST(p75 AS BIGINT) AS p75, most_popular, least_popular, top5, bottom5
FROM stats WHERE unique_hashtags > 0
"""

SUMMARY_RELATIVE_COUNTS_SQL = POSTS_SQL + """
, lists AS (
  SELECT 'top5' AS list, word, "count", CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS position
  FROM counts
  UNION ALL
  SELECT 'bottom5', word, "count", CAST(row_number() OVER (ORDER BY "count", word) AS INTEGER) FROM counts
), firsts AS (SELECT list, "count" AS first FROM lists WHERE position = 1)
SELECT l.list, l.position, l.word, l."count",
       CAST(round(l."count" * 100.0 / f.first) AS INTEGER) AS relative_pct
FROM lists l JOIN firsts f USING (list) WHERE l.position <= 5
"""

TAG_SHARE_SQL = POSTS_SQL + """
, top AS (SELECT word, "count", row_number() OVER (ORDER BY "count" DESC, word) AS position
          FROM counts ORDER BY "count" DESC, word LIMIT 10)
SELECT CAST(position AS INTEGER) AS position, word, "count",
       CAST(round("count" * 100.0 / sum("count") OVER ()) AS INTEGER) AS share_pct
FROM top QUALIFY position <= 6
"""

TAG_TIERS_SQL = POSTS_SQL + """
SELECT word, "count",
       CASE WHEN "count" >= 0.66 * max("count") OVER () THEN 'HOT'
            WHEN "count" >= 0.33 * max("count") OVER () THEN 'MID' ELSE 'LOW' END AS tier
FROM counts
"""

WATCHLIST_COUNTS_SQL = POSTS_SQL + """
, top AS (SELECT word, "count" FROM counts ORDER BY "count" DESC, word LIMIT 10)
SELECT w.tag AS word, CAST(coalesce(t."count", 0) AS BIGINT) AS "count"
FROM watched w LEFT JOIN top t ON t.word = w.tag
"""

TAG_PROFILE_SQL = POSTS_SQL + """
, hours AS (
  SELECT word, hour(event_time) AS h, count(*) AS n FROM mentions WHERE event_time IS NOT NULL GROUP BY 1, 2
), peak AS (SELECT word, arg_min(h, (n * -1, h)) AS peak_hour FROM hours GROUP BY word)
, per_tag AS (
  SELECT word, CAST(count(*) AS BIGINT) AS "count", min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM mentions GROUP BY word
)
SELECT p.word, p."count",
       CAST(row_number() OVER (ORDER BY p."count" DESC, p.word) AS INTEGER) AS rank,
       p."count" * 100.0 / sum(p."count") OVER () AS share_pct,
       CASE WHEN p."count" >= 0.66 * max(p."count") OVER () THEN 'HOT'
            WHEN p."count" >= 0.33 * max(p."count") OVER () THEN 'MID' ELSE 'LOW' END AS tier,
       p.first_seen, p.last_seen, CAST(k.peak_hour AS INTEGER) AS peak_hour
FROM per_tag p LEFT JOIN peak k USING (word)
"""
