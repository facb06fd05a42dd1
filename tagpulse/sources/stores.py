"""Readers for the keyed stores earlier runs left behind, and the watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.time import parse_utc_text


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trend_counts(trend_store: DataFrame) -> DataFrame:
    """(word, count, rank, last_seen) of the stored trends; exact copies collapse."""
    return trend_store.select("word", "count", "rank", "last_seen").dropDuplicates()


def hourly_rows(hourly_store: DataFrame) -> DataFrame:
    return hourly_store.select("hour", "word", "count", "last_updated").dropDuplicates()


def pair_rows(pair_store: DataFrame) -> DataFrame:
    return pair_store.select("tag_a", "tag_b", "count", "last_seen").dropDuplicates()


def window_rows(window_store: DataFrame) -> DataFrame:
    """Stored windows with their text bounds read as UTC timestamps."""
    return (window_store.dropDuplicates(["word", "window_start", "window_end", "window_count"])
            .select("word", parse_utc_text(F.col("window_start")).alias("window_start"),
                    parse_utc_text(F.col("window_end")).alias("window_end"),
                    F.col("window_count").cast("long").alias("window_count")))


def watch_list(watch_tags: DataFrame, list_name: str = "dashboard") -> DataFrame:
    """Tags of one watch list as typed (case and spaces kept)."""
    return watch_tags.where(F.col("list_name") == list_name).select("tag")
