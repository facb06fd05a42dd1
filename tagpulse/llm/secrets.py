"""Secret scans through a trigram index.

Each rule's regular expression yields a Boolean query over trigrams that any
match must contain.  A batch of texts is indexed by those trigrams only, the
queries intersect and join their postings, and the expression itself runs on
the candidates alone.  Rules without mandatory trigrams scan every text.

Null texts count as empty.  Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.texts import map_texts
from tagpulse.llm.words import LOWER, text_bytes


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the shortest length of ``group`` that counts."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# What may stand between the lines of a key: white space, quotes and other marks, or escaped line breaks.
_GAP = r"""(?:[\s>|*#"',;]|\\[nr])+"""
_HEADER = r"(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t>|*#]*[A-Za-z-]+:[^\r\n\\]*)"
#: A private key up to its END line or, without one, to the end of its base64 lines.
PRIVATE_KEY = (r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
               r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
               rf"|{_HEADER}*(?:{_GAP}[A-Za-z0-9+/]{{16,}}={{0,2}})+"
               rf"(?:{_GAP}[A-Za-z0-9+/]+(?:={{1,2}}|(?=[\x20\t]*(?:[\"'\\\r\n]|\Z))))?(?:{_GAP}=[A-Za-z0-9+/]{{4}})?)?")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # Starting only where no token character stands before keeps long runs of them linear.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

#: A query holds if each clause has an alternative all of whose trigrams occur.
Query = list[list[frozenset[str]]]


def _strings(tokens, most: int = 64) -> set[str] | None:
    """All lower-cased strings that the tokens match, or None if they are too many."""
    found = {""}
    for kind, value in tokens:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            more = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(x) for x in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            more = (inner := _strings(value[2])) and inner | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > most:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match of ``pattern`` contains, lower-cased; empty if there are none."""
    clauses: Query = []
    run = {""}
    for token in [*parser.parse(pattern), None]:
        more = token and _strings([token])
        if more and len(run) * len(more) <= 64:
            run = {a + b for a in run for b in more}
            continue
        if all(len(x) >= 3 for x in run):
            clauses.append([frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in run])
        run = more or {""}
    return clauses


def _candidates(texts: pa.Array, queries: Sequence[Query]) -> list[np.ndarray]:
    """For each query, the rows whose trigrams satisfy it."""
    wanted = sorted({t for q in queries for clause in q for x in clause for t in x})
    codes = np.array([int.from_bytes(t.encode("latin-1"), "big") for t in wanted], dtype=np.uint32)
    number = np.zeros(1 << 24, dtype=np.uint8)
    number[codes] = np.arange(1, len(codes) + 1)
    postings: dict[str, list[np.ndarray]] = {t: [] for t in wanted}
    for row, data, offsets in text_bytes(texts):
        low = LOWER[data].astype(np.uint32)
        which = number[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(which)
        # A trigram across two texts only adds a candidate.
        rows = np.searchsorted(offsets, at, side="right") - 1 + row
        for i in np.unique(which[at]):
            postings[wanted[i - 1]].append(np.unique(rows[which[at] == i]))
    index = {t: np.unique(np.concatenate(x)) if x else np.zeros(0, np.int64) for t, x in postings.items()}
    return [reduce(np.intersect1d, [reduce(np.union1d, [reduce(np.intersect1d, [index[t] for t in x]) for x in clause])
                                    for clause in q]) if q else np.arange(len(texts)) for q in queries]


def find_spans(texts: pa.Array, rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of each secret of each text, by start, then in the order of the rules."""
    strings = texts.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    for k, (rule, rows) in enumerate(zip(rules, _candidates(texts, [trigram_query(r.pattern) for r in rules]))):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in rows:
            if strings[i]:
                found[i] += [(m.start(), k, m.end()) for m in search(strings[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[(rules[k].kind, start, end) for start, k, end in sorted(x)] for x in found]


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, spans): all secrets of each text, as structs of kind, start and end."""
    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in find_spans(texts, rules)]
        return {"spans": pa.array(spans, _SPANS_ARROW)}

    return map_texts(docs.select("doc_id", "text"), measure, f"spans {_SPANS}")


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; overlapping secrets become one mark."""
    def clean(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
        parts, end = [], 0
        for _, a, b in spans:
            if a >= end:
                parts += [text[end:a], mark]
            end = max(end, b)
        return "".join([*parts, text[end:]]) if spans else text

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array(list(map(clean, texts.to_pylist(), find_spans(texts, rules))), pa.string())}

    return map_texts(docs, measure, "text string").select(docs.columns)
