"""Jobs over the CSV export of posts: typed reads, replay as messages, ad-hoc
SQL over its hash-prefixed tokens, and a batch backfill of every result table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import counts as C, extract, pairs, temporal
from tagpulse.session import materialize, work_dir
from tagpulse.sources import csv as csv_source
from tagpulse.sources.results import VersionedTable
from tagpulse.sources.stores import read_table, table_path, watch_list

# The ad-hoc queries, in Spark SQL over the view of hash-prefixed tokens.
TOP10_SQL = "SELECT word, COUNT(*) AS cnt FROM hashtags_table GROUP BY word ORDER BY cnt DESC, word LIMIT 10"
TOP5_SQL = "SELECT word, COUNT(*) AS count FROM hashtags_table GROUP BY word ORDER BY count DESC, word LIMIT 5"
SELECTED_SQL = ("SELECT word, COUNT(*) AS count FROM hashtags_table "
                "WHERE word IN (SELECT tag FROM watched_tags) GROUP BY word")


def csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's raw (user, text, timestamp) rows."""
    return read_table(spark, data_dir, "post_csv").select("user", "text", "timestamp")


def read_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts (author, text, event_time) from the export's rows."""
    return csv_source.typed_posts(csv_rows(spark, data_dir))


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.encode_posts(csv_rows(spark, data_dir))


def publish_csv_posts(spark: SparkSession, data_dir: str, topic: str | None = None,
                      kafka_options: dict | None = None) -> DataFrame:
    """Replay the export as unkeyed messages and return what was written.

    Without broker options the messages go to a folder under the session's
    checkpoint folder, in the topic's (key, value) layout.
    """
    target = work_dir(spark, "published_posts", table_path(data_dir, "post_csv"))
    written = csv_source.publish_posts(csv_rows(spark, data_dir), target, topic, kafka_options)
    if written is None:
        return csv_source.encode_posts(csv_rows(spark, data_dir)).select(
            F.lit(None).cast("binary").alias("key"), "value")
    return spark.read.parquet(written)


def register_hashtags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the export's hash-prefixed tokens (case kept) as view ``hashtags_table``."""
    toks = extract.hashtags_prefix(csv_source.typed_posts(csv_rows(spark, data_dir)), key=())
    view = toks.select("word")
    view.createOrReplaceTempView("hashtags_table")
    return view


def csv_sql_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    register_hashtags_table(spark, data_dir)
    return spark.sql(TOP10_SQL)


def csv_sql_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    register_hashtags_table(spark, data_dir)
    return spark.sql(TOP5_SQL)


def csv_sql_selected(spark: SparkSession, data_dir: str, list_name: str = "dashboard") -> DataFrame:
    """Counts of the listed tags, matched exactly; the list is a subquery, not literals."""
    register_hashtags_table(spark, data_dir)
    watch_list(read_table(spark, data_dir, "watch_tags"), list_name).createOrReplaceTempView("watched_tags")
    return spark.sql(SELECTED_SQL)


def backfill_tables(spark: SparkSession, posts: DataFrame, root: str, version: int = 0) -> dict[str, VersionedTable]:
    """Build every result table from a batch of posts, each as version ``version``.

    A rerun rewrites the same versions, so it replaces, never adds.  The
    mentions are computed once into a checkpoint and shared by all tables.
    """
    timed_posts = posts.select("text", "event_time")
    mention_rows = materialize(extract.mentions(timed_posts), "mentions")
    tables = {name: VersionedTable(f"{root}/{name}") for name in (
        "trends", "analytics_summary", "trending_windows", "velocity_alerts",
        "hourly_stats", "peak_hours", "cooccurrence", "cooccurrence_summary")}

    def build(name: str, rows: DataFrame, summary: str, summarize) -> None:
        tables[name].write(rows, version)
        tables[summary].write(summarize(tables[name].read(spark, version)).withColumn("updated_at", F.current_timestamp()), version)

    def trends() -> None:
        ranked = C.rank_tags(C.tag_activity(mention_rows)).select("word", "count", "rank", "last_seen")
        build("trends", ranked, "analytics_summary", lambda t: C.analytics_summary(t.select("word", "count")))

    def windows() -> None:
        counted = temporal.window_activity(mention_rows).withColumn("recorded_at", F.current_timestamp())
        build("trending_windows", counted, "velocity_alerts", lambda t: temporal.velocity_alerts(temporal.fastest_rising(temporal.velocity_previous(t))))

    def hours() -> None:
        build("hourly_stats", temporal.hourly_activity(mention_rows), "peak_hours",
              lambda t: temporal.peak_hours(temporal.hour_profile(temporal.hour_totals(t))))

    def together() -> None:
        counted = pairs.pair_activity(pairs.tag_pairs(timed_posts, key=(), keep=("event_time",)))
        build("cooccurrence", counted, "cooccurrence_summary", lambda t: pairs.pair_list(pairs.top_pairs(t.select("tag_a", "tag_b", "count"))))

    # The four groups don't read each other, so Spark may run their jobs side by side.
    with ThreadPoolExecutor(4) as pool:
        for done in [pool.submit(group) for group in (trends, windows, hours, together)]:
            done.result()
    return tables


def csv_backfill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all result tables from the CSV export; return the trends table."""
    root = work_dir(spark, "csv_backfill", table_path(data_dir, "post_csv"), run="backfill")
    tables = backfill_tables(spark, read_posts_csv(spark, data_dir), root)
    return tables["trends"].read(spark)


# Reference SQL for the jobs above (DuckDB over the same tables).
_CSV_POSTS_SQL = r"""
WITH posts AS (
  SELECT "user" AS author, text,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS event_time
  FROM post_csv
), hashtags_table AS (
  SELECT t AS word FROM (SELECT unnest(string_split(text, ' ')) AS t FROM posts WHERE text IS NOT NULL)
  WHERE starts_with(t, '#')
), mentions AS (
  SELECT lower(t) AS word, event_time
  FROM (SELECT unnest(string_split(text, ' ')) AS t, event_time FROM posts WHERE text IS NOT NULL)
  WHERE regexp_full_match(t, '#[A-Za-z0-9_]{2,}')
)
"""

READ_POSTS_CSV_SQL = _CSV_POSTS_SQL + "SELECT author, text, event_time FROM posts"

CSV_SQL_TOP10_SQL = _CSV_POSTS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM hashtags_table GROUP BY word ORDER BY cnt DESC, word LIMIT 10
"""

CSV_SQL_TOP5_SQL = _CSV_POSTS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM hashtags_table GROUP BY word ORDER BY "count" DESC, word LIMIT 5
"""

CSV_SQL_SELECTED_SQL = _CSV_POSTS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM hashtags_table
WHERE word IN (SELECT tag FROM watch_tags WHERE list_name = 'dashboard') GROUP BY word
"""

CSV_BACKFILL_TRENDS_SQL = _CSV_POSTS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS "count",
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, max(event_time) AS last_seen
FROM mentions GROUP BY word
"""
