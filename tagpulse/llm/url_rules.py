"""URL filters: a short list of site rules, and association rules for what the list leaves open.

1. Each URL is cut into tokens: the domains it lies in, words of its path, and
   names of its query parameters.
2. Token combinations that often occur with one verdict among labelled URLs are
   grown as in FP-growth, from the rarest token on, each over the URLs that hold it.
   All frequent tokens take part.  Spark's own FP-growth lists every frequent
   combination, which are 2^n for n tokens that go together; here a combination is
   grown only while a longer one can still decide more surely than its parts.
3. An inverted index holds each rule under its rarest token.  A URL looks up its
   own tokens there, and of the rules that it holds whole the surest decides.

Everything runs on DataFrame functions in the JVM.  Equal URLs are judged once
and count once, so a URL that fills a third of the table weighs nothing.  A null
URL has no host, no path and no tokens, and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import join_lookup
from tagpulse.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Least share of the labelled URLs that must support a rule, and its least confidence.
SUPPORT, CONFIDENCE = 0.001, 0.9
#: Fewest labelled URLs that support a rule, however few there are in all.
LEAST = 5
#: Characters of the longest domain name that DNS allows.
LONGEST_DOMAIN = 253


class SiteRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A-Z lower-cased; '' without one."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_tokens(urls: DataFrame) -> DataFrame:
    """Add ``tokens``, the distinct tokens of ``url``: ``host:`` and a domain, ``label:`` and the
    first part of a longer host, ``path:`` and a word, ``query:`` and a parameter's name.
    """
    # Each array is made once, inside a generator, however often later steps read it.
    host = host_of("url")
    # What is left of the longest domain, with one character more, ends in the first label.
    labels = F.split(F.right(host, F.lit(LONGEST_DOMAIN + 1)), r"\.")
    labels = F.when(F.length(host) > LONGEST_DOMAIN, F.slice(labels, 2, LONGEST_DOMAIN)).otherwise(labels)
    first = F.when(host.like("%.%.%"), F.substring_index(host, ".", 1))
    parts = F.struct(labels.alias("labels"), first.alias("first"),
                     F.split(F.lower(path_of("url")), r"[^\p{L}\p{N}]+").alias("words"),
                     F.split(F.regexp_extract("url", r"\?([^#]*)", 1), "[&;]").alias("names"))
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_url.labels"), F.lit(1))), lambda n: F.concat(
        F.lit("host:"), F.array_join(F.slice("_url.labels", -n, n), ".")))
    label = F.array(F.concat(F.lit("label:"), F.coalesce("_url.first", F.lit(""))))
    words = F.transform("_url.words", lambda x: F.concat(F.lit("path:"), x))
    names = F.transform("_url.names", lambda x: F.concat(F.lit("query:"), F.substring_index(x, "=", 1)))
    found = F.concat(domains, label, words, names)
    found = F.filter(F.array_distinct(found), lambda x: ~x.isin("host:", "label:", "path:", "query:"))
    return (urls.where("url IS NOT NULL").select("*", F.explode(F.array(parts)).alias("_url"))
            .select("*", F.explode(F.array(found)).alias("tokens")).drop("_url"))


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Number of the longest rule that fits, or null."""
    longest = sorted(range(len(rules)), key=lambda i: -len(rules[i].host + rules[i].path))
    fits = [F.when(((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), F.lit(i))
            for i in longest]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns of ``urls`` (without tokens) and of the rules that each URL holds whole."""
    held = F.forall("items", lambda x: F.array_contains("tokens", x))
    posted = urls.select("*", F.explode("tokens").alias("rarest"))
    return join_lookup(posted, rules, ["rarest"], "inner").where(held).drop("tokens")


def _grow(baskets: DataFrame, mixed: DataFrame) -> DataFrame:
    """Baskets (items, rest, n, blocked) of the combinations ``mixed``, each one token longer than those of ``baskets``.

    ``rest`` are the tokens of ``n`` URLs that come after the combination's last one.
    """
    last = mixed.select(F.slice("items", 1, F.size("items") - 1).alias("items"), F.element_at("items", -1).alias("token"))
    longer = baskets.select("*", F.posexplode("rest").alias("at", "token"))
    return (join_lookup(longer, last, ["items", "token"], "inner")
            .select(F.array_append("items", F.col("token")).alias("items"),
                    F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n", "blocked")
            .where(F.size("rest") > 0).groupBy("items", "rest").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")))


def _count_longer(baskets: DataFrame, mixed: DataFrame, least: float) -> DataFrame:
    """(items, n, blocked, low, high) of the frequent combinations one token longer than those of ``baskets``.

    Each has all its parts in ``mixed`` and stands in fewer URLs than any of them.  ``low`` and
    ``high`` are the least and greatest share of blocked URLs among its parts and theirs.
    """
    longer = (baskets.select("items", F.explode("rest").alias("token"), "n", "blocked").groupBy("items", "token")
              .agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
              .where(F.greatest(F.col("blocked"), F.col("n") - F.col("blocked")) >= least)
              .select(F.array_append("items", F.col("token")).alias("items"), "n", "blocked"))
    parts = longer.select("*", F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("part"))
    share = F.col("blocked") / F.col("n")
    known = mixed.select(F.col("items").alias("part"), F.col("n").alias("part_n"),
                         F.least("low", share).alias("low"), F.greatest("high", share).alias("high"))
    return (join_lookup(parts, known, ["part"], "inner").where("n < part_n").groupBy("items", "n", "blocked")
            .agg(F.count(F.lit(1)).alias("parts"), F.min("low").alias("low"), F.max("high").alias("high"))
            .where(F.col("parts") == F.size("items")).drop("parts"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(items, alike, rarest, decision, support, confidence) of the rules that ``labelled`` (url, verdict) bears out.

    These are all token combinations with enough support and confidence, except
    those with a part that decides alike and as surely.  Of tokens that stand in
    exactly the same labelled URLs one is named in ``items``, and ``alike`` lists, for
    each item, all tokens that fulfil it.  A URL labelled both ways counts as
    blocked.  No labelled URLs give no rules.
    """
    urls = labelled.where("url IS NOT NULL").groupBy("url").agg((F.max("verdict") == BLOCK).cast("long").alias("blocked"))
    urls = materialize(with_tokens(urls).select("blocked", "tokens", F.xxhash64("url").alias("key")), "labelled-urls")
    total = urls.count()
    least = max(LEAST, support * total)
    tokens = urls.select("key", "blocked", F.explode("tokens").alias("token"))
    counts = (tokens.groupBy("token")
              .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("key").alias("keys"), F.sum("blocked").alias("blocked"))
              .where(F.greatest(F.col("blocked"), F.col("n") - F.col("blocked")) >= least))
    alike = F.sort_array(F.collect_list(F.struct(F.length("token"), "token")))["token"]
    counts = materialize(counts.groupBy("n", "keys", "blocked").agg(alike.alias("alike")), "url-tokens")
    # If all URLs of a combination have one verdict, no longer one can be surer.
    is_mixed = "blocked > 0 AND blocked < n"
    found = [counts.select(F.slice("alike", 1, 1).alias("items"), "n", "blocked",
                           F.lit(2.0).alias("low"), F.lit(-1.0).alias("high"))]
    mixed = found[0].where(is_mixed)
    held = join_lookup(tokens, mixed.select(F.get("items", F.lit(0)).alias("token"), "n"), ["token"], "inner")
    baskets = (held.groupBy("key", "blocked").agg(F.sort_array(F.collect_list(F.struct("n", "token")))["token"].alias("rest"))
               .groupBy("rest").agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("blocked"))
               .select(F.array().cast("array<string>").alias("items"), "rest", "n", "blocked"))
    while not mixed.isEmpty():
        baskets = materialize(_grow(baskets, mixed), "url-baskets")
        found.append(materialize(_count_longer(baskets, mixed, least), "url-combinations"))
        mixed = found[-1].where(is_mixed)
    blocks = F.col("blocked") * 2 >= F.col("n")
    decided = F.when(blocks, F.col("blocked")).otherwise(F.col("n") - F.col("blocked"))
    share = F.col("blocked") / F.col("n")
    rules = (reduce(DataFrame.unionByName, found)
             .where((decided >= least) & (decided / F.col("n") >= confidence)
                    & F.when(blocks, share > F.col("high")).otherwise(share < F.col("low")))
             .select("items", F.when(blocks, BLOCK).otherwise(ALLOW).alias("decision"),
                     (decided / F.lit(total)).alias("support"), (decided / F.col("n")).alias("confidence")))
    named = rules.select("*", F.posexplode("items").alias("at", "item"))
    return (join_lookup(named, counts.select(F.get("alike", F.lit(0)).alias("item"), "alike"), ["item"], "inner")
            .groupBy("items", "decision", "support", "confidence")
            .agg(F.sort_array(F.collect_list(F.struct("at", "alike")))["alike"].alias("alike"))
            .select("items", "alike", F.get("items", F.lit(0)).alias("rarest"), "decision", "support", "confidence"))


def judge_urls(pages: DataFrame, listed: Sequence[SiteRule], support: float = SUPPORT,
               confidence: float = CONFIDENCE, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page.

    ``rule`` is the longest listed rule that fits, and its verdict holds.  Other
    pages are judged by mined rules, and allowed if none fits.  The rules are mined
    from ``labelled`` (url, verdict), by default the pages that the list decides.
    """
    pages = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    rule = site_rule(F.col("host"), F.col("path"), listed)
    names = F.array(*[F.lit(r.host + r.path) for r in listed]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in listed]).cast("array<string>")
    pages = (pages.withColumn("number", rule).withColumn("rule", F.get(names, F.col("number")))
             .withColumn("decided", F.get(verdicts, F.col("number"))).drop("number"))
    if labelled is None:
        labelled = pages.where("decided IS NOT NULL").select("url", F.col("decided").alias("verdict"))
    rules = materialize(mine_rules(labelled, support, confidence), "mined-url-rules")
    open_urls = pages.where("decided IS NULL AND url IS NOT NULL").select("url").distinct()
    items = materialize(rules.select(F.explode(F.arrays_zip("items", "alike")).alias("x"))
                        .select(F.col("x.items").alias("item"), F.explode("x.alike").alias("token")).distinct(), "url-items")
    held = (join_lookup(with_tokens(open_urls).select("url", F.explode("tokens").alias("token")), items, ["token"], "inner")
            .groupBy("url").agg(F.collect_set("item").alias("tokens")))
    surest = F.max_by("decision", F.struct("confidence", "support", "decision"))
    found = materialize(_matches(held, rules.drop("alike")).groupBy("url").agg(surest.alias("mined")), "url-verdicts")
    return join_lookup(pages, found, ["url"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "mined", F.lit(ALLOW)).alias("verdict"))
