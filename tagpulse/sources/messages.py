"""Post messages: the topic's rows, decoded into posts.

A message body is UTF-8 JSON ``{"user", "text", "timestamp"}``, all strings.
Bodies that are null, not valid UTF-8, not JSON, truncated, single-quoted
(Python-style) or not an object give no post; `invalid_messages` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse import schemas
from tagpulse.functions.time import parse_post_time

# Strict JSON: no single quotes, no NaN, no unquoted names or control chars.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Field of an object put after the body.  The parser stops after the first
# complete value, so a body is one object exactly if this one comes second.
# Its value is a digest of the body, which no body can contain.
_END = "_end"
_BODIES = T.ArrayType(T.StructType([*schemas.BODY.fields, T.StructField(_END, T.StringType())]))


def read_messages(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a folder or file of messages in the topic's row layout.

    ``partitions`` spreads the rows over that many tasks, at the cost of a
    shuffle; it helps only where the files are few and cannot be split.
    """
    df = spark.read.schema(schemas.MESSAGE).parquet(path)
    return df.repartition(partitions) if partitions else df


def _body(value: Column) -> Column:
    """Struct of the values that the body parses into and the digest that must end them."""
    text, digest = F.try_validate_utf8(value.cast("string")), F.sha1(value)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), digest, F.lit('"}]')), _BODIES, _JSON_OPTIONS)
    return F.struct(parsed.alias("values"), digest.alias("digest"))


def with_body(raw: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "value")) -> DataFrame:
    """``keep`` columns plus ``_body``, the parsed body struct, null when unusable.

    The parse sits inside a one-element generator: a filter on its result
    cannot be pushed below it, so the JSON is parsed once per message rather
    than once per later reference.
    """
    parsed = raw.select(*keep, F.explode(F.array(_body(F.col("value")))).alias("_parsed"))
    single = (F.size("_parsed.values") == 2) & (F.get("_parsed.values", F.lit(1))[_END] == F.col("_parsed.digest"))
    return parsed.select(*keep, F.when(single, F.get("_parsed.values", F.lit(0))).alias("_body"))


def decode_posts(raw: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One post per message whose body is a JSON object.

    Columns: ``keep`` of the message, author, text, event_time (the post's own time
    read as UTC, null when missing or malformed).  Replays stay separate posts.
    Works unchanged on a streaming DataFrame.
    """
    parsed = with_body(raw, keep)
    return (parsed
            .where(F.col("_body").isNotNull())
            .select(*keep,
                    F.col("_body.user").alias("author"),
                    F.col("_body.text").alias("text"),
                    parse_post_time(F.col("_body.timestamp")).alias("event_time")))


def invalid_messages(raw: DataFrame) -> DataFrame:
    """Messages that give no usable post time, with the first failing reason.

    ``null_value`` (no body), ``bad_json`` (not one JSON object) or
    ``bad_timestamp`` (decodes, but the post time is missing or malformed).
    Together with the decoded posts that have a time, every message appears
    exactly once.
    """
    parsed = with_body(raw)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_body").isNull(), F.lit("bad_json"))
              .when(parse_post_time(F.col("_body.timestamp")).isNull(), F.lit("bad_timestamp")))
    return (parsed.select("partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def assign_processing_time(posts: DataFrame) -> DataFrame:
    """Replace each post's time with the processing clock of its batch."""
    return posts.withColumn("event_time", F.current_timestamp())
