"""Ready-made jobs ``f(spark, data_dir)`` over a folder that holds ``documents.parquet`` and its companions.

Each applies one operator with production settings to the whole table and
reports one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (decontamination, language, licenses, mixture, near_duplicates, quality_model, quality_rules,
                          secrets, suffix_model, toxicity, url_rules)
from tagpulse.sources.stores import read_table

#: Sites that are judged by name; everything else is left to mined rules.
SITE_RULES = (
    url_rules.SiteRule("allow", "com", "/"),
    url_rules.SiteRule("block", "example.com", "/en/"),
    url_rules.SiteRule("allow", "www.example.com", "/en/"),
    url_rules.SiteRule("block", "net", "/es/"),
    url_rules.SiteRule("block", "net", "/fr/"),
)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and the licence sentences found."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda x: x["kind"].isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, long hexadecimal strings and other secrets in each document."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    base = ("assign", "access", "hex")
    return found.select("doc_id", *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(_joined(_of_kinds(*base)), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of each document, and whether it stays for the group."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items concerned."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    return (language.identify_languages(read_table(spark, data_dir, "documents"))
            .withColumnRenamed("language", "lang_pred"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; predicted toxic from 0.5 on."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; predicted good from 0.3 on."""
    scored = quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under a suffix tree, beside a unigram base score."""
    return suffix_model.score_likelihood(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed site rule that decides, if any."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
