"""Counts, ranks and distribution statistics against hand results and brute force."""

import random

from pyspark.sql import functions as F

from tagpulse.operators import approx, counts as C, extract, ranking
from tests.fixtures import counts_df, edge_posts


def _counts(spark):
    return C.tag_counts(extract.mentions(edge_posts(spark)))


def test_statistics_on_edge_posts(spark):
    s = C.analytics_summary(_counts(spark)).first()
    assert (s.total_mentions, s.unique_hashtags, s.avg_count, s.std_dev) == (12, 4, 3.0, 1.58)
    assert (s.median, s.p25, s.p75) == (3.0, 1, 4)
    assert tuple(s.most_popular) == ("#tea", 5) and tuple(s.least_popular) == ("#42", 1)
    assert [tuple(t) for t in s.top5] == [("#tea", 5), ("#rain", 4), ("#b_2", 2), ("#42", 1)]
    assert [tuple(t) for t in s.bottom5] == [("#42", 1), ("#b_2", 2), ("#rain", 4), ("#tea", 5)]


def test_share_and_tiers(spark):
    assert [r.share_pct for r in C.tag_share(_counts(spark)).orderBy("position").collect()] == [42, 33, 17, 8]
    tiers = {r.word: r.tier for r in C.tag_tiers(_counts(spark)).collect()}
    assert tiers == {"#tea": "HOT", "#rain": "HOT", "#b_2": "MID", "#42": "LOW"}


def test_quartiles_floor_rank(spark):
    c = counts_df(spark, [(f"#t{i:02d}", i) for i in range(1, 12)])
    q = C.count_quartiles(c).first()
    assert (q.p25, q.p75) == (2, 8)
    assert C.count_median(c).first().median == 6.0
    even = counts_df(spark, [("#a", 1), ("#b", 2), ("#c", 4), ("#d", 7)])
    assert C.count_median(even).first().median == 3.0


def test_empty_input(spark):
    empty = counts_df(spark, [])
    assert tuple(C.count_totals(empty).first()) == (0, 0, 0.0)
    assert C.count_stddev(empty).first().std_dev == 0.0
    assert C.count_median(empty).first().median == 0.0
    assert tuple(C.count_quartiles(empty).first()) == (0, 0)
    assert C.analytics_summary(empty).count() == 0
    assert C.extreme_tags(empty).count() == 0


def test_single_and_tied(spark):
    one = counts_df(spark, [("#solo", 3)])
    assert C.count_stddev(one).first().std_dev == 0.0
    tied = counts_df(spark, [("#b", 2), ("#a", 2), ("#c", 2)])
    assert [r.word for r in C.rank_tags(tied).orderBy("rank").collect()] == ["#a", "#b", "#c"]
    assert tuple(C.extreme_tags(tied).first().least_popular) == ("#a", 2)


def test_global_row_number_matches_sort(spark):
    rng = random.Random(7)
    data = [(f"#w{i}", rng.choice([1, 1, 1, 2, 3, 50])) for i in range(3000)]
    df = counts_df(spark, data).repartition(13)
    got = {r.word: r.rank for r in ranking.global_row_number(df, C.by_count_desc(), num_partitions=7).collect()}
    want = {w: i + 1 for i, (w, _) in enumerate(sorted(data, key=lambda x: (-x[1], x[0])))}
    assert got == want


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    data = [(g, f"#w{i}", rng.randint(1, 9)) for g in range(4) for i in range(400)]
    df = spark.createDataFrame(data, "g int, word string, count long")
    got = {(r.g, r.position): r.word for r in ranking.top_k_per_group(
        df, ["g"], [F.col("count").desc(), F.col("word")], 10, "word", buckets=8).collect()}
    want = {}
    for g in range(4):
        rows = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:10]
        want.update({(g, i + 1): r[1] for i, r in enumerate(rows)})
    assert got == want


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(11)
    words = [f"#hot{i}" for i in range(5) for _ in range(3000 - 400 * i)] + \
            [f"#tail{rng.randint(0, 20000)}" for _ in range(40000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    tracked = 2000
    bound = 3.5 * len(words) / tracked
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r["count"] for r in approx.approx_top_tags(df, 10, tracked).collect()}
    assert all(abs(c - exact[w]) <= bound for w, c in got.items())
    assert {f"#hot{i}" for i in range(5)} <= set(got)
    assert approx.approx_top_tags(df.limit(0)).count() == 0


def test_distinct_estimate(spark):
    df = spark.createDataFrame([(f"#t{i % 5000}",) for i in range(20000)], "word string")
    est = approx.approx_distinct_tags(df).first().distinct_tags
    assert abs(est - 5000) <= 0.05 * 5000
    assert approx.approx_distinct_tags(df.limit(0)).first().distinct_tags == 0


def test_approx_quartiles_near_ceil_rank(spark):
    values = list(range(1, 1001))
    c = counts_df(spark, [(f"#t{v}", v) for v in values])
    q = approx.approx_count_quartiles(c).first()
    for got, p in ((q.p25, 0.25), (q.p50, 0.5), (q.p75, 0.75)):
        assert abs(values.index(got) + 1 - int(-(-p * 1000 // 1))) <= 10
