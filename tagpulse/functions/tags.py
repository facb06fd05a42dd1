"""Tag grammars.

Text is split on the space character U+0020 only, so a tab or newline stays
inside its token.  Three grammars decide which tokens are tags:

* prefix: any token whose first character is ``#`` (the ad-hoc SQL grammar)
* strict: ``#`` plus two or more ASCII letters, digits or ``_`` (the live grammar)
* alnum:  ``#`` plus one or more ASCII letters or digits (the listing grammar)

Anchoring uses ``\\z`` so a token that ends in a newline does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-token patterns of the strict and alnum grammars.
STRICT_TAG = r"^#[A-Za-z0-9_]{2,}\z"
ALNUM_TAG = r"^#[A-Za-z0-9]+\z"

# The strict grammar as a search pattern over whole texts: a match must start
# at the text start or after a space, and end at the text end or before a space,
# so it is exactly one whole space-delimited token.
_STRICT_IN_TEXT = r"(?<![^ ])#[A-Za-z0-9_]{2,}(?![^ ])"


def tokens(text: Column) -> Column:
    """Array of the text's tokens; empty text gives one empty token."""
    return F.split(text, " ", -1)


def is_prefix_tag(token: Column) -> Column:
    return token.startswith("#")


def is_strict_tag(token: Column) -> Column:
    return token.rlike(STRICT_TAG)


def is_alnum_tag(token: Column) -> Column:
    return token.rlike(ALNUM_TAG)


def strict_tags(text: Column) -> Column:
    """Lower-cased strict-grammar tags of a text, in text order, repeats kept.

    One regex pass over the text, evaluated in the JVM; null text gives null.
    Equal to splitting, keeping strict tokens and lower-casing them.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(_STRICT_IN_TEXT), 0), F.lower)
