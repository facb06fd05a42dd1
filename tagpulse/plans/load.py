"""Shared loading steps for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import extract
from tagpulse.sources import messages
from tagpulse.sources.stores import read_table, table_path


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.read_messages(spark, table_path(data_dir, "post_messages"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts: partition, offset, author, text, event_time."""
    return messages.decode_posts(raw_messages(spark, data_dir))


def mention_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_time, word) per mention, the fast path for aggregations."""
    return extract.mentions(posts(spark, data_dir))


def watch(spark: SparkSession, data_dir: str, list_name: str = "dashboard") -> DataFrame:
    from tagpulse.sources.stores import watch_list
    return watch_list(read_table(spark, data_dir, "watch_tags"), list_name)


# Reference SQL (DuckDB, tables registered as views under their names): the
# decoded posts, their tokens and the canonical mentions.  Query SQL in the
# plan modules starts with this WITH clause.
POSTS_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS body
  FROM post_messages
), posts AS (
  SELECT "partition", "offset",
         json_extract_string(body, '$.user') AS author,
         json_extract_string(body, '$.text') AS text,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.timestamp'),
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(json_extract_string(body, '$.timestamp') AS TIMESTAMP) END AS event_time
  FROM msg
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), tokens AS (
  SELECT "partition", "offset", text, event_time,
         unnest(string_split(text, ' ')) AS token,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM posts WHERE text IS NOT NULL
), mentions AS (
  SELECT "partition", "offset", text, CAST(pos AS INTEGER) AS pos, lower(token) AS word, event_time
  FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9_]{2,}')
), counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM mentions GROUP BY word
), watched AS (
  SELECT DISTINCT tag FROM watch_tags WHERE list_name = 'dashboard'
)
"""
