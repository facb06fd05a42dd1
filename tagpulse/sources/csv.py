"""The CSV export of posts and its replay onto the topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.functions.time import parse_post_time


def read_csv_rows(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV with the fixed three-string schema; nothing inferred.

    Quoted fields may use doubled quotes; leading and trailing spaces are kept.  Quoted fields
    may also span lines, which ties each file to one task.  For files whose fields hold no line
    breaks, ``line_breaks=False`` lets many tasks share a large file.
    """
    return (spark.read.schema(schemas.CSV_POST)
            .option("header", "true").option("multiLine", str(line_breaks).lower())
            .option("escape", '"').option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def typed_posts(rows: DataFrame) -> DataFrame:
    """(user, text, timestamp) strings -> posts (author, text, event_time).

    ``author`` and ``text`` are unchanged; an unparseable time becomes null and
    the row is kept.  Repeated rows stay repeated.
    """
    return rows.select(F.col("user").alias("author"), F.col("text"),
                       parse_post_time(F.col("timestamp")).alias("event_time"))


def read_posts_csv(spark: SparkSession, path: str, infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Typed posts from a CSV export file or folder.

    By default the schema is fixed and times are parsed by the post-time rule.
    ``infer=True`` lets Spark infer column types from the data instead (an
    extra pass over the input; a malformed time then makes the whole column
    text), for ad-hoc exploration only.  ``line_breaks`` is as in `read_csv_rows`.
    """
    if infer:
        return (spark.read.option("header", "true").option("inferSchema", "true")
                .option("multiLine", "true").option("escape", '"').csv(path)
                .withColumnRenamed("user", "author").withColumnRenamed("timestamp", "event_time"))
    return typed_posts(read_csv_rows(spark, path, line_breaks))


def encode_posts(rows: DataFrame) -> DataFrame:
    """Each (user, text, timestamp) row as a UTF-8 JSON message body ``value``.

    Null fields are written as JSON null, so parsing gives the row back exactly.
    """
    body = F.to_json(F.struct("user", "text", "timestamp"), {"ignoreNullFields": "false"})
    return rows.select(F.encode(body, "UTF-8").alias("value"))


def publish_posts(rows: DataFrame, target: str, topic: str | None = None,
                  kafka_options: dict | None = None) -> str | None:
    """Write every row as an unkeyed message.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) and a topic,
    the messages go to the broker.  Otherwise each call writes a new folder
    ``run=<id>`` under ``target`` holding the messages in the topic's row
    layout (key, value), and returns its path; nothing existing is replaced.
    """
    messages = encode_posts(rows).select(F.lit(None).cast("binary").alias("key"), "value")
    if kafka_options:
        (messages.write.format("kafka").options(**kafka_options)
         .option("topic", topic).save())
        return None
    path = f"{target.rstrip('/')}/run={uuid.uuid4().hex}"
    messages.write.mode("errorifexists").parquet(path)
    return path
