"""Periodic runs, URL rules and hard negatives against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tagpulse.llm import hard_negatives
from tagpulse.llm.hard_negatives import mine_hard_negatives, pack
from tagpulse.llm.periodic_runs import collapse_runs
from tagpulse.llm.url_rules import SiteRule, judge_urls, mine_rules

RANDOM = random.Random(7)


def runs_of(words):
    """(start, length, smallest period) of each run, by comparing all pairs of words."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def looped_text():
    words = [str(RANDOM.randrange(RANDOM.choice([1, 2, 60]))) for _ in range(RANDOM.choice([0, 6, 50, 400]))]
    for _ in range(RANDOM.randint(0, 3)):
        unit = [RANDOM.choice(["a", "A", "b", "né", "Y"]) for _ in range(RANDOM.randint(1, 60))]
        at = RANDOM.randint(0, len(words))
        words[at:at] = [unit[i % len(unit)] for i in range(RANDOM.randint(3 * len(unit), 6 * len(unit)))]
    return RANDOM.choice([" ", "\n", " \t "]).join(words) + RANDOM.choice(["", "\n"])


def test_runs_match_brute_force(spark):
    texts = [None, "", " \n ", "x", "x " * 5, "x " * 6, "ab " * 50_000, *[looped_text() for _ in range(150)]]
    rows = [(i % 150, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "y y y y y y y", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, collapsed int")
    found = {}
    for r in collapse_runs(docs.select("doc_id", "text", "runs", "collapsed")).collect():
        found.setdefault(r.doc_id, []).append(([tuple(x) for x in r.runs], r.collapsed))
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) == 50_000 else runs_of(words)
        again = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert (runs, " ".join(w for i, w in enumerate(words) if i not in again)) in found[doc_id]
    assert collapse_runs(docs.limit(0)).count() == 0


LISTED = [SiteRule("allow", "com", "/"), SiteRule("block", "shop.com", "/buy/"), SiteRule("allow", "www.shop.com", "/buy/")]


def test_urls(spark):
    urls = {
        "http://A.Shop.com/buy/1?x#y": ("a.shop.com", "/buy/1", "shop.com/buy/", "block"),
        "http://www.SHOP.com/buy/#a/b": ("www.shop.com", "/buy/", "www.shop.com/buy/", "allow"),
        "http://myshop.com/buy/": ("myshop.com", "/buy/", "com/", "allow"), "http://shop.com": ("shop.com", "", None, "allow"),
        "x://Él.com?q=://b.com/": ("Él.com", "", None, "allow"), "no url": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http:///p": ("", "/p", None, "allow"), "a://" + "b." * 20_000 + "com/": None,
        "http://b.org/" + "p/" * 20_000: None}
    rows = [(i, u, "clash", "clash") for i, u in enumerate(urls)] * 2 + [(None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, verdict string")
    judged = judge_urls(pages, LISTED).collect()
    assert len(judged) == len(rows)
    for r in judged:
        want = urls[rows[r.page_id][1]] if r.page_id is not None else urls[None]
        assert want is None or tuple(r)[1:] == want
    assert judge_urls(pages.limit(0), LISTED).count() == 0 and {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_mined_url_rules(spark):
    def url(kind, i):
        return f"http://{RANDOM.choice(['a', 'b', 'c'])}.{kind}.org/{RANDOM.choice(['x', 'y'])}/{i}"

    # Bad pages are those of "ads", and those of "mix" below /y/.
    urls = [url(RANDOM.choice(["ads", "news", "mix"]), i) for i in range(600)]
    bad = [".ads." in u or ".mix." in u and "/y/" in u for u in urls]
    labelled = spark.createDataFrame([(u, "block" if b else "allow") for u, b in zip(urls[:400], bad)] * 2 + [(None, "block")],
                                     "url string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    judged = {r.page_id: r.verdict for r in judge_urls(pages, [], labelled=labelled).collect()}
    assert all(judged[i] == ("block" if b else "allow") for i, b in enumerate(bad))
    # Support and confidence are exact over distinct labelled URLs, and no rule contains a shorter one as sure.
    rules = {frozenset(r["items"]): r for r in mine_rules(labelled).collect()}
    assert frozenset(["host:mix.org", "path:y"]) in rules or frozenset(["label:mix", "path:y"]) in rules
    for items, r in rules.items():
        held = [b for u, b in zip(urls[:400], bad) if all(holds(x, u) for x in items)]
        agree = sum(b == (r.decision == "block") for b in held)
        assert (r.support, r.confidence) == (agree / 400, agree / len(held)) and r.confidence >= 0.9
        assert not any(rest < items and rules[rest].decision == r.decision and len(items) == len(rest) + 1
                       and rules[rest].confidence >= r.confidence for rest in rules)


def holds(token, url):
    kind, _, value = token.partition(":")
    host, *path = url.removeprefix("http://").split("/")
    return {"host": f".{host}".endswith("." + value), "label": host.split(".")[0] == value, "path": value in path}[kind]


def test_url_rules_are_complete(spark):
    # Bad pages have p1 with q1 or p2 with q2, so that no word tells anything alone; p1 always comes with p1too.
    def words():
        pair = [RANDOM.choice(["p1", "p2"]), RANDOM.choice(["q1", "q2"])]
        return [*pair, *(f"n{i}" for i in range(9) if RANDOM.random() < 0.5)], pair[0][1] == pair[1][1]

    rows = [words() for _ in range(240)]
    urls = [(f"http://h.org/{'/'.join(w)}/{i}".replace("p1", "p1/p1too"), "block" if b else "allow")
            for i, (w, b) in enumerate(rows)]
    n, blocked = Counter(), Counter()
    for held, bad in rows:
        held = ["host:org", *("path:" + w for w in held)]
        for part in (frozenset(c) for size in range(1, len(held) + 1) for c in combinations(held, size)):
            n[part] += 1
            blocked[part] += bad
    sure = {}
    for part in sorted(n, key=len):
        agree = max(blocked[part], n[part] - blocked[part])
        rule = ("block" if blocked[part] * 2 >= n[part] else "allow", agree / 240, agree / n[part])
        if agree >= 5 and rule[2] >= 0.9 and not any(p < part and r[0] == rule[0] and r[2] >= rule[2] for p, r in sure.items()):
            sure[part] = rule
    labelled = spark.createDataFrame(urls, "url string, verdict string")
    found = mine_rules(labelled).collect()
    assert len(found) == len(sure) >= 4
    assert {frozenset(r["items"]): (r.decision, r.support, r.confidence) for r in found} == sure
    # Either of two words that always came together fulfils a rule.
    pages = spark.createDataFrame([(0, "http://h.org/p1/q1"), (1, "http://h.org/p1too/q1"), (2, "http://h.org/p1too/q2")],
                                  "page_id bigint, url string")
    judged = {r.page_id: r.verdict for r in judge_urls(pages, [], labelled=labelled).collect()}
    assert judged == {0: "block", 1: "block", 2: "allow"}


def test_url_rules_for_deep_domains(spark):
    urls = [f"http://{i}.{kind}.a.b.c.d.e.f.g.h.org/" for i in range(40) for kind in ("bad", "good")]
    labelled = spark.createDataFrame([(u, "block" if "bad" in u else "allow") for u in urls[:60]], "url string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert all((r.verdict == "block") == ("bad" in urls[r.page_id]) for r in judge_urls(pages, [], labelled=labelled).collect())


@pytest.mark.parametrize("large", [False, True])
def test_hard_negatives(spark, monkeypatch, large):
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 5)).round(1) * (40_000 if large else 1)  # rounding makes ties
    points[200:320] = points[7]
    rows = [(i, int(rng.integers(3)), [float(x) for x in v], "clash", 0) for i, v in enumerate(points)]
    whole = [(i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v, *_ in rows]
    odd = [(None, 1, [1.0] * 5), (900, None, [1.0] * 5), (910, 1, None), (920, 1, [1.0, None, 1.0, 1.0, 1.0]),
           (930, 1, [float("nan")] * 5), (940, 1, [float("inf")] * 5), (950, 2, [9.0]), (960, 2, [])]
    whole += [(950, 2, np.array([9 * 256, 0, 0, 0, 0])), (960, 2, np.zeros(5, int))]
    vectors = spark.createDataFrame(rows + [(*x, None, None) for x in odd],
                                    "vec_id bigint, label int, embedding array<double>, slot string, tile int")
    want = []
    for i, label, v in whole:
        if i % 50:
            continue
        scored = sorted((-int(v @ x), j, other) for j, other, x in whole if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [(n, t) for t, n, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            want += [(i, j, rank, n, -s, -t) for rank, (n, t) in enumerate(near, 1)]
    found = mine_hard_negatives(vectors, "vec_id % 50 = 0")
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert mine_hard_negatives(vectors.limit(0), "true").count() == 0
    assert mine_hard_negatives(vectors, "false").count() == 0


def test_tree_leaves_hold_all_rows():
    points = np.random.default_rng(5).integers(0, 4, (1000, 3))
    order, starts = pack(points, 32)
    assert sorted(order) == list(range(1000)) and starts[-1] == 1000 and (np.diff(starts) <= 32).all()
