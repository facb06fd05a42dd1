"""Jobs from the post topic to posts, tokens, tags and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import extract, graph, pairs
from tagpulse.plans.load import POSTS_SQL, posts, raw_messages, watch
from tagpulse.sources import messages


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts decoded from message bodies, with the post's own UTC time."""
    return posts(spark, data_dir)


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages giving no usable post time, with the reason (the quarantine)."""
    return messages.invalid_messages(raw_messages(spark, data_dir))


def posts_with_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.posts_with_hash(posts(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.tokenize(posts(spark, data_dir))


def hashtags_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.hashtags_prefix(posts(spark, data_dir))


def hashtags_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.hashtags_strict(posts(spark, data_dir))


def hashtags_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.hashtags_alnum(posts(spark, data_dir))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_mentions(posts(spark, data_dir))


def select_tags(spark: SparkSession, data_dir: str, list_name: str = "dashboard") -> DataFrame:
    """Mentions of the tags on one watch list, matched exactly."""
    return extract.select_tags(extract.extract_mentions(posts(spark, data_dir)),
                               watch(spark, data_dir, list_name))


def assign_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions stamped with the processing clock instead of the post time."""
    return extract.extract_mentions(messages.assign_processing_time(posts(spark, data_dir)))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.post_tags(posts(spark, data_dir))


def multi_tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.multi_tag_posts(posts(spark, data_dir))


def post_tags_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.post_tags_by_text(posts(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.tag_pairs(posts(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.pair_counts(pairs.tag_pairs(posts(spark, data_dir)))


def pair_counts_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.pair_counts_by_text(posts(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return pairs.top_pairs(pair_counts(spark, data_dir), k)


def tag_cooccurrence_components(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Tags grouped into clusters linked by pairs seen in at least ``min_count`` posts."""
    return graph.tag_components(pair_counts(spark, data_dir), min_count)




# Reference SQL for the jobs above (DuckDB over the same tables).

DECODE_POSTS_SQL = POSTS_SQL + 'SELECT "partition", "offset", author, text, event_time FROM posts'

INVALID_MESSAGES_SQL = POSTS_SQL + r"""
SELECT m."partition", m."offset",
       CASE WHEN m.value IS NULL THEN 'null_value'
            WHEN p."offset" IS NULL THEN 'bad_json'
            ELSE 'bad_timestamp' END AS reason
FROM msg m LEFT JOIN posts p ON m."partition" = p."partition" AND m."offset" = p."offset"
WHERE p."offset" IS NULL OR p.event_time IS NULL
"""

POSTS_WITH_HASH_SQL = POSTS_SQL + """
SELECT "partition", "offset", author, text, event_time FROM posts WHERE strpos(text, '#') > 0
"""

TOKENIZE_POSTS_SQL = POSTS_SQL + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token FROM tokens
"""

HASHTAGS_PREFIX_SQL = POSTS_SQL + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS word, event_time
FROM tokens WHERE starts_with(token, '#')
"""

HASHTAGS_STRICT_SQL = POSTS_SQL + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS word, event_time
FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9_]{2,}')
"""

HASHTAGS_ALNUM_SQL = POSTS_SQL + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS word, event_time
FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9]+')
"""

EXTRACT_MENTIONS_SQL = POSTS_SQL + 'SELECT "partition", "offset", pos, word, event_time FROM mentions'

SELECT_TAGS_SQL = POSTS_SQL + """
SELECT "partition", "offset", pos, word, event_time FROM mentions WHERE word IN (SELECT tag FROM watched)
"""

POST_TAGS_SQL = POSTS_SQL + """
SELECT "partition", "offset", list_sort(list(word)) AS tags FROM mentions GROUP BY 1, 2
"""

MULTI_TAG_POSTS_SQL = POSTS_SQL + """
SELECT "partition", "offset", list_sort(list(word)) AS tags FROM mentions GROUP BY 1, 2 HAVING count(*) > 1
"""

POST_TAGS_BY_TEXT_SQL = POSTS_SQL + """
SELECT text, list_sort(list(word)) AS tags FROM mentions GROUP BY text
"""

_DISTINCT_POST_TAGS = """
, post_words AS (SELECT DISTINCT "partition", "offset", word FROM mentions)
, pairs AS (
  SELECT a."partition", a."offset", a.word AS tag_a, b.word AS tag_b
  FROM post_words a JOIN post_words b
    ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.word < b.word
)
"""

TAG_PAIRS_SQL = POSTS_SQL + _DISTINCT_POST_TAGS + 'SELECT "partition", "offset", tag_a, tag_b FROM pairs'

PAIR_COUNTS_SQL = POSTS_SQL + _DISTINCT_POST_TAGS + """
SELECT tag_a, tag_b, CAST(count(*) AS BIGINT) AS "count" FROM pairs GROUP BY 1, 2
"""

PAIR_COUNTS_BY_TEXT_SQL = POSTS_SQL + """
, text_words AS (SELECT DISTINCT text, word FROM mentions)
SELECT a.word AS tag_a, b.word AS tag_b, CAST(count(*) AS BIGINT) AS "count"
FROM text_words a JOIN text_words b ON a.text = b.text AND a.word < b.word
GROUP BY 1, 2
"""

TOP_PAIRS_SQL = POSTS_SQL + _DISTINCT_POST_TAGS + """
SELECT tag_a, tag_b, CAST(count(*) AS BIGINT) AS "count" FROM pairs GROUP BY 1, 2
ORDER BY "count" DESC, tag_a, tag_b LIMIT 10
"""

TAG_COOCCURRENCE_COMPONENTS_SQL = POSTS_SQL.replace("WITH msg", "WITH RECURSIVE msg", 1) + _DISTINCT_POST_TAGS + """
, edges AS (
  SELECT tag_a AS u, tag_b AS v FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2
), links AS (SELECT u, v FROM edges UNION SELECT v, u FROM edges)
, reach AS (
  SELECT u AS word, u AS other FROM links
  UNION
  SELECT r.word, l.v FROM reach r JOIN links l ON r.other = l.u
)
SELECT word, min(other) AS component FROM reach GROUP BY word
"""
