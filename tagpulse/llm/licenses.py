"""Licence scans by sentence rules.

A text is normalised and searched for sentences known from licence notices,
whether they stand on one line or are wrapped.  They become identifiers, in
text order, and ordered rules over identifiers name the licences.  Everything
runs in the JVM within the row, so there is no shuffle.  Null and empty texts
name no licence.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNDER = ("(?:dual )?(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available) under (?:the terms (?:and conditions )?of )?"
          "(?:the |an? )?")
#: Pointers to the licence text that often end a notice.
_SEE = ("(?: the license)?(?: see(?: the| file| accompanying| licen[sc]e| copying| md| txt){1,6}"
        "(?: for(?: more| full| the){0,3} (?:details|information|text))?)?")
_TERMS = "you can redistribute it and or modify it under the terms of the gnu general public license"
_FSF = " as published by the free software foundation"
_LATER = "(?: or(?: at your option)?(?: any)? (?:later|newer)(?: version)?)"

#: Licences that an SPDX line may name by their identifiers.
SPDX = ("Apache-2.0", "MIT", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0-only", "GPL-2.0-or-later", "LGPL-3.0-only",
        "LGPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0", "ISC",
        "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "BSD-3-Clause", "BSD-2-Clause")


def _normal(text: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


#: Known licence sentences and their identifiers.  Sentences are normalised (lower case, one space between
#: runs of letters and digits); groups of a regular expression give their variants.
SENTENCES: dict[str, str] = {
    f"{_UNDER}apache(?: software)? license (?:version |v)?2 0{_SEE}": "apache-notice",
    f"{_UNDER}apache 2 0(?: license)?{_SEE}": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    f"{_UNDER}mit(?: x11)?(?: open source)? licen[sc]e(?: mit)?{_SEE}": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    "(?: and associated documentation files the software to deal in the software without restriction including without "
    "limitation(?: on)? the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
    "software and to permit persons to whom the software is furnished to do so(?: subject to the following conditions)?)?":
        "mit-grant",
    **{text: name for v in "32" for text, name in (
        (f"{_UNDER}(?:gnu )?(?:general public license|gpl)(?: gpl)? ?(?:version |v)?{v}(?: 0)?{_LATER}(?: license)?{_SEE}",
         f"gpl{v}-later-notice"),
        (f"{_UNDER}(?:gnu )?(?:general public license|gpl)(?: gpl)? ?(?:version |v)?{v}(?: 0)?(?: only)?(?: license)?{_SEE}",
         f"gpl{v}-notice"),
        (f"either version {v} of the license or at your option any later version", f"version-{v}-or-later"),
        (f"{_TERMS}{_FSF} either version {v} of the license or at your option any later version", f"gpl{v}-later-terms"),
        (f"{_TERMS}(?: version {v}(?: only)?{_FSF}|{_FSF} version {v}(?: of the license)?(?: only)?)", f"gpl{v}-terms"),
        (f"version {v} of the license", f"version-{v}"))},
    "free software": "free-software",
    f"{_TERMS}(?:{_FSF})?": "gpl-terms",
    **{f"{_UNDER}(?:cc {short}|creative commons attribution{long}(?: cc {short})?) 4 0(?: international)?(?: public)?"
       f"(?: licen[sc]e)?(?: cc {short} 4 0)?{_SEE}": f"cc-{short.replace(' ', '-')}-notice"
       for short, long in (("by nc", " non ?commercial"), ("by", ""), ("by sa", " share ?alike"))},
    **{f"{_UNDER}(?:gnu )?(?:{long}|{short})(?: {short})? ?(?:version |v)?{v}{_LATER if later else '(?: only)?'}(?: license)?{_SEE}":
       f"{short}{v[0]}{'-later' if later else ''}-notice"
       for short, long, versions in (("lgpl", "(?:lesser|library) general public license", ("3(?: 0)?", "2 1")),
                                     ("agpl", "affero general public license", ("3(?: 0)?",)))
       for v in versions for later in (True, False)},
    "this source code form is subject to the terms of the mozilla public license(?: v(?: 2 0)?)?": "mpl-notice",
    f"{_UNDER}(?:mozilla public license|mpl) ?(?:v |version |v)?2 0(?: license)?{_SEE}":
        "mpl-notice",
    f"{_UNDER}isc licen[sc]e{_SEE}": "isc-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
    "(?: provided that the above copyright notice and this permission notice appear in all copies)?": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    f"{_UNDER}unlicense{_SEE}": "unlicense-grant",
    f"{_UNDER}(?:cc0|creative commons (?:cc0|zero))(?: 1 0)?(?: universal)?(?: public domain dedication)?(?: licen[sc]e)?{_SEE}": "cc0-notice",
    **{f"spdx license identifier {_normal(name)}": f"spdx-{name}" for name in SPDX},
    "redistribution and use in source and binary forms with or without modification are permitted"
    "(?: provided that the following conditions are met)?": "bsd-grant",
    "neither the names? of (?s:.{1,100}?) nor the names? of (?:its |their |any |other |the ){0,4}contributors may be used"
    "(?: to endorse or promote products derived from this software(?: without specific prior written permission)?)?":
        "bsd-endorsement",
}

#: Licence and the identifiers that name it, which must follow each other among a text's identifiers.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant",)),
    *[rule for v in "32" for rule in (
        (f"GPL-{v}.0-only", (f"gpl{v}-notice",)),
        (f"GPL-{v}.0-only", ("free-software", f"gpl{v}-terms")),
        (f"GPL-{v}.0-only", ("free-software", "gpl-terms", f"version-{v}")),
        (f"GPL-{v}.0-or-later", (f"gpl{v}-later-notice",)),
        (f"GPL-{v}.0-or-later", ("free-software", f"gpl{v}-later-terms")),
        (f"GPL-{v}.0-or-later", ("free-software", "gpl-terms", f"version-{v}-or-later")))],
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    *[(f"{short.upper()}-{name}-{kind}", (f"{short}{name[0]}{later}-notice",))
      for short, name in (("lgpl", "3.0"), ("lgpl", "2.1"), ("agpl", "3.0"))
      for kind, later in (("only", ""), ("or-later", "-later"))],
    ("MPL-2.0", ("mpl-notice",)),
    ("ISC", ("isc-notice",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-notice",)),
    *[(name, (f"spdx-{name}",)) for name in SPDX],
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant",)),
)


def scan_licenses(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """(doc_id, sentence_ids, licenses): known sentences in text order, and the distinct licences they name.

    A sentence begins and ends with a line, at a semicolon or colon, or at `.`, `!` or `?`
    before white space, and may go on over line breaks; its subject may be missing, so it may also
    begin after "is" or "are".  Of several known sentences that begin at one place, the longest
    entry counts.  ``licenses`` is in the order of ``rules``; where the rule for one
    licence begins with another's whole rule, only the longer match counts.
    """
    # Sentence ends become bars; semicolons that begin a line are comment marks.
    text = F.replace(F.lower(F.coalesce("text", F.lit(""))), F.lit("spdx-license-identifier:"), F.lit("spdx-license-identifier "))
    text = F.regexp_replace(text, r"(?<![\n;])[;:]+|[.!?]+(?=\s|$)", "|")
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n|]+", " "), r" ?\n[ \n]*", "\n")
    entries = "|".join(sorted(sentences, key=len, reverse=True)).replace(" ", "[ \\n]") or "(?!)"
    pattern = rf"(?:\A|[\n|]|(?<![^ \n|])(?:is|are)(?=[ \n]))[ \n]*({entries})(?= ?(?:[\n|]|\z))"
    kinds: dict[str, list[str]] = {}
    for sentence in sorted(sentences, key=len, reverse=True):
        kinds.setdefault(sentences[sentence], []).append(sentence)

    def identify(x: Column) -> Column:
        plain = F.translate(x, "\n", " ")
        return F.coalesce(*[F.when(plain.rlike(rf"\A(?:{'|'.join(k)})\z"), F.lit(i)) for i, k in kinds.items()],
                          F.lit(None).cast("string"))

    ids = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), identify)
    found = docs.select("doc_id", F.explode(F.array(ids)).alias("sentence_ids"))
    line = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))

    def text(rule: Sequence[str]) -> str:
        return "".join(f" {x} " for x in rule)

    named = []
    for name, rule in rules:
        rest = line
        for _, longer in rules:
            if len(longer) > len(rule) and tuple(longer[:len(rule)]) == tuple(rule):
                rest = F.replace(rest, F.lit(text(longer)), F.lit(" "))
        named.append(F.when(F.contains(rest, F.lit(text(rule))), F.lit(name)))
    return found.select("doc_id", "sentence_ids", F.array_distinct(F.array_compact(F.array(*named))).alias("licenses"))
