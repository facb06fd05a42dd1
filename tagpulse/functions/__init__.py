"""Column expressions shared by the operators."""

from tagpulse.functions.tags import (
    ALNUM_TAG, STRICT_TAG, is_alnum_tag, is_prefix_tag, is_strict_tag, strict_tags, tokens,
)
from tagpulse.functions.time import parse_post_time, utc_hour, utc_text
