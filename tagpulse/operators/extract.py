"""From posts to tokens, tags and mentions.

All of these are row-local: they add no shuffle and run unchanged on streams.
A post is identified by its key columns (``partition, offset`` for messages).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import tags as G

POST_KEY = ("partition", "offset")


def posts_with_hash(posts: DataFrame) -> DataFrame:
    """Posts whose text holds ``#`` anywhere; null or empty text is dropped."""
    return posts.where(F.col("text").contains("#"))


def tokenize(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """One row per space-separated token with its 0-based position.

    Tokens are unchanged; two adjacent spaces give an empty token, and empty
    text gives one empty token.  Null text gives no rows.
    """
    return posts.select(*key, F.posexplode(G.tokens(F.col("text"))).alias("pos", "token"))


def _tagged_tokens(posts: DataFrame, keep, key: Sequence[str], lower: bool) -> DataFrame:
    toks = posts.select(*key, "event_time",
                        F.posexplode(G.tokens(F.col("text"))).alias("pos", "word"))
    word = F.lower("word") if lower else F.col("word")
    return toks.where(keep(F.col("word"))).select(*key, "pos", word.alias("word"), "event_time")


def hashtags_prefix(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """Every token starting with ``#``, unchanged (``#``, ``##x``, ``#Tag!``)."""
    return _tagged_tokens(posts, G.is_prefix_tag, key, lower=False)


def hashtags_strict(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """Tokens that are wholly ``#`` plus two or more ASCII letters, digits or ``_``; case kept."""
    return _tagged_tokens(posts, G.is_strict_tag, key, lower=False)


def hashtags_alnum(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """Tokens that are wholly ``#`` plus one or more ASCII letters or digits; case kept."""
    return _tagged_tokens(posts, G.is_alnum_tag, key, lower=False)


def extract_mentions(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """Canonical mentions with positions: strict tags, lower-cased, repeats kept.

    Columns: key..., pos (token position), word, event_time (may be null).
    """
    return _tagged_tokens(posts, G.is_strict_tag, key, lower=True)


def with_tags(posts: DataFrame) -> DataFrame:
    """Add ``tags``: the post's mentions in text order (one regex pass per text)."""
    return posts.withColumn("tags", G.strict_tags(F.col("text")))


def mentions(posts: DataFrame, keep: Sequence[str] = ("event_time",)) -> DataFrame:
    """Mentions without positions: one ``word`` row per tag occurrence.

    The fast path for aggregations; same rows as `extract_mentions`.
    """
    return posts.select(*keep, F.explode(G.strict_tags(F.col("text"))).alias("word"))


def select_tags(mention_rows: DataFrame, watch: DataFrame) -> DataFrame:
    """Mentions whose word equals a watched tag exactly (case and spaces matter).

    ``watch`` has one column ``tag``; a tag listed twice does not double rows.
    The watch list joins as a semi join, so its size never multiplies rows.
    """
    wanted = watch.select(F.col("tag").alias("word")).distinct()
    return mention_rows.join(wanted, "word", "left_semi").select(*mention_rows.columns)


def post_tags(posts: DataFrame, key: Sequence[str] = POST_KEY, min_mentions: int = 1) -> DataFrame:
    """Each post's mentions, sorted by code point, repeats kept.

    Formed inside the row from the post's own text: no shuffle.  Posts with
    fewer than ``min_mentions`` mentions are dropped.
    """
    tags = F.array_sort(G.strict_tags(F.col("text")))
    return (posts.select(*key, tags.alias("tags"))
            .where(F.size("tags") >= F.lit(min_mentions)))


def multi_tag_posts(posts: DataFrame, key: Sequence[str] = POST_KEY) -> DataFrame:
    """Posts with two or more mentions, counted before repeats are removed."""
    return post_tags(posts, key, min_mentions=2)


def post_tags_by_text(posts: DataFrame) -> DataFrame:
    """Mentions of all posts sharing one exact text, repeats and replays kept.

    Every copy of a text has the same tags, so copies are first counted with a
    map-side-combined count per text (a text sent a million times costs one
    row per task), and the tag list is repeated by that count afterwards.
    """
    per_text = posts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    tags = F.array_sort(G.strict_tags(F.col("text")))
    repeated = F.flatten(F.transform(tags, lambda t: F.array_repeat(t, F.col("copies").cast("int"))))
    return (per_text.select("text", repeated.alias("tags"))
            .where(F.size("tags") > 0))
