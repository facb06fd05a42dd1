"""Connected components against union-find; merges and result tables are idempotent."""

import datetime as dt
import random

from tagpulse.operators import graph, merge
from tagpulse.sources.results import BatchTable, VersionedTable


def test_components_match_union_find(spark):
    rng = random.Random(2)
    nodes = [f"#n{i:03d}" for i in range(200)]
    edges = [tuple(sorted(rng.sample(nodes, 2))) for _ in range(150)]
    edges += [(f"#c{i:03d}", f"#c{i + 1:03d}") for i in range(40)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a, b in edges:
        for x in (a, b):
            members.setdefault(find(x), set()).add(x)
    want = {x: min(group) for group in members.values() for x in group}
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.word: r.component for r in graph.connected_components(df).collect()}
    assert got == want


def test_merge_add_and_set(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    stored = spark.createDataFrame([("#a", 2, t0), ("#b", 1, t1)], "word string, count long, last_seen timestamp")
    delta = spark.createDataFrame([("#a", 3, t1), ("#c", 1, None)], "word string, count long, last_seen timestamp")
    got = {r.word: (r["count"], r.rank, r.last_seen) for r in merge.merge_trends(stored, delta).collect()}
    assert got == {"#a": (5, 1, t1), "#b": (1, 2, t1), "#c": (1, 3, None)}
    s2 = spark.createDataFrame([("#a", 1, 9)], "word string, w int, n long")
    d2 = spark.createDataFrame([("#a", 1, 4), ("#a", 2, 7)], "word string, w int, n long")
    got = sorted(map(tuple, merge.merge_set(s2, d2, ["word", "w"], ["n"]).collect()))
    assert got == [("#a", 1, 4), ("#a", 2, 7)]


def test_versioned_rewrite_changes_nothing(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "trends"))
    df = spark.createDataFrame([("#a", 1)], "word string, count long")
    table.write(df, 0)
    table.write(df, 0)
    assert table.versions(spark) == [0]
    assert table.read(spark).collect() == df.collect()


def test_batch_table_fold_and_compaction(spark, tmp_path):
    adds = BatchTable(str(tmp_path / "pairs"), ["k"], "add", time_cols=("t",))
    sets = BatchTable(str(tmp_path / "trends"), ["k"], "set")
    t = dt.datetime(2024, 1, 1)
    for b, rows in enumerate([[("x", 1), ("y", 2)], [("x", 3)], [("y", 1), ("z", 5)]]):
        df = spark.createDataFrame([(k, n, t) for k, n in rows], "k string, count long, t timestamp")
        adds.write(df, b)
        adds.write(df, b)  # a retried batch overwrites itself
        sets.write(df.select("k", "count"), b)
    def as_map(table):
        return {r.k: r["count"] for r in table.read(spark).collect()}
    assert as_map(adds) == {"x": 4, "y": 3, "z": 5}
    assert as_map(sets) == {"x": 3, "y": 1, "z": 5}
    adds.compact(spark, 1)
    sets.compact(spark, 1)
    assert as_map(adds) == {"x": 4, "y": 3, "z": 5}
    assert as_map(sets) == {"x": 3, "y": 1, "z": 5}
    assert {r.k: r["count"] for r in adds.read(spark, upto=1).collect()} == {"x": 4, "y": 2}
