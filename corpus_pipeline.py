"""Turns raw documents into a clean, deduplicated training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on; the last adds how much of each document the mix takes.  ``run`` writes each
stage's result as Parquet and reads it for the next, so a lost executor costs
one stage at most.

Rows are judged one by one, by their place in the input files: repeated rows
are copies of each other, and rows without an id are judged like all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.decontamination import find_contamination
from tagpulse.llm.mixture import mix_sources
from tagpulse.llm.near_duplicates import near_duplicates
from tagpulse.llm.quality_rules import judge_documents
from tagpulse.llm.secrets import redact_secrets
from tagpulse.llm.texts import join_lookup
from tagpulse.session import materialize
from tagpulse.sources.stores import read_table


def _without(docs: DataFrame, reject: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``reject`` doesn't return; it sees a key for each row as ``doc_id``.

    The smallest key has the smallest id; rows without one come last.
    ``docs`` must come straight from files; rows made in memory are written first.
    """
    docs = docs if docs.inputFiles() else materialize(docs, "documents")
    rows = docs.withColumn("_row", F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"))
    keys = materialize(reject(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row")), "dropped")
    return join_lookup(rows, keys, ["_row"], "left_anti").drop("_row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents, and hosts that mostly have such."""
    return _without(docs, lambda rows: judge_documents(rows).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, lambda rows: near_duplicates(rows).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = read_table(spark, data_dir, "benchmark")
    return _without(docs, lambda rows: find_contamination(rows, items).where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; ``n_chars`` is the length of what remains."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the weighted mix; ``taken`` is the number of words it takes from each, repeats included.

    Different rows that share an id take the same share of their source's budget; rows without
    an id stay, with a null ``taken``.  An earlier column ``taken`` is replaced.
    """
    docs = docs.drop("taken")
    mixed = materialize(mix_sources(docs).where("doc_id IS NOT NULL").groupBy("doc_id")
                        .agg(F.max("taken").alias("taken")), "mix")
    return join_lookup(docs, mixed, ["doc_id"]).where("taken IS NULL OR taken > 0").select(*docs.columns, "taken")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
