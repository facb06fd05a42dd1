"""Rebuild every result table from all posts ever received, each distinct post counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.distinct import POST, distinct_posts
from tagpulse.plans.csv_export import backfill_tables, read_posts_csv
from tagpulse.plans.live import key_rows
from tagpulse.plans.load import POSTS_SQL, raw_messages
from tagpulse.session import work_dir
from tagpulse.sources.messages import decode_posts, invalid_messages
from tagpulse.sources.results import VersionedTable

_KEYED = ("trends", "trending_windows", "hourly_stats", "cooccurrence")


def rebuild(spark: SparkSession, messages: DataFrame, exported: DataFrame, root: str, version: int = 0) -> dict[str, VersionedTable]:
    """Write archive, quarantine, result tables and snapshots below ``root``, each as one version.

    ``archive`` holds the distinct posts of both sources by UTC ``day`` (null without a time),
    ``quarantine`` the messages without a usable time and why.  Each table's earlier version stays readable until
    the new one is complete; the same version written again replaces itself.
    """
    archive, quarantine = VersionedTable(f"{root}/archive"), VersionedTable(f"{root}/quarantine")
    posts = distinct_posts(decode_posts(messages).select(*POST).unionByName(exported.select(*POST)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    # Posts of one day stand together; range partitioning still cuts a busy day into several files.
    archive.write(posts.withColumn("day", day).repartitionByRange("day", F.xxhash64(*POST)), version, ("day",))
    quarantine.write(invalid_messages(messages), version)
    return backfill_tables(spark, archive.read(spark, version), root, version) | {"archive": archive, "quarantine": quarantine}


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables from the topic and the CSV export together; return the rows of the four keyed ones."""
    root = work_dir(spark, "rebuild_history", data_dir, run="rebuild")
    tables = rebuild(spark, raw_messages(spark, data_dir), read_posts_csv(spark, data_dir), root)
    return key_rows(spark, {name: tables[name].read(spark) for name in _KEYED})


# Reference SQL for the job above (DuckDB over the same tables).
REBUILD_HISTORY_SQL = POSTS_SQL + r"""
, exported AS (
  SELECT "user" AS author, text,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS event_time
  FROM post_csv
), once AS (
  SELECT row_number() OVER () AS id, text, event_time
  FROM (SELECT author, text, event_time FROM posts UNION SELECT author, text, event_time FROM exported)
), said AS (
  SELECT id, event_time, lower(token) AS word
  FROM (SELECT id, event_time, unnest(string_split(text, ' ')) AS token FROM once WHERE text IS NOT NULL)
  WHERE regexp_full_match(token, '#[A-Za-z0-9_]{2,}')
), tagged AS (SELECT DISTINCT id, event_time, word FROM said)
SELECT 'trends' AS "table", word, '' AS detail, count(*) AS "count", max(event_time) AS last_seen FROM said GROUP BY word
UNION ALL
SELECT 'trending_windows', word, strftime(make_timestamp((epoch_us(event_time) // 30000000 - i) * 30000000), '%Y-%m-%d %H:%M:%S') AS detail,
       count(*), max(event_time) FROM said, range(2) r(i) WHERE event_time IS NOT NULL GROUP BY word, 3
UNION ALL
SELECT 'hourly_stats', word, CAST(hour(event_time) AS VARCHAR) AS detail, count(*), max(event_time)
FROM said WHERE event_time IS NOT NULL GROUP BY word, 3
UNION ALL
SELECT 'cooccurrence', a.word, b.word, count(*), max(a.event_time) FROM tagged a JOIN tagged b ON a.id = b.id AND a.word < b.word GROUP BY 2, 3
"""
