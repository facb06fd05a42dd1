"""Streams equal batch over several micro-batches and a restart, and never re-add totals."""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile

import pytest
from tagpulse.plans import history
from tagpulse.sources.results import BatchTable
from tagpulse.streaming import jobs


def _write_batch(spark, folder, n, rows):
    # Made-up posts, one Parquet file per micro-batch.
    data = [(None, json.dumps({"user": "u", "text": t, "timestamp": ts}).encode(), "posts", 0, n * 10 + i,
             dt.datetime(2024, 1, 1), 0) for i, (t, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    df.coalesce(1).write.parquet(os.path.join(folder, f"batch-{n}"))


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


BATCHES = [
    [("#aa #bb", "2024-01-01 00:00:10")],
    [("#aa", "2024-01-01 00:10:00")],
    [("#bb #aa", "2024-01-01 00:10:05")],
    [("#cc", "2024-01-01 00:00:11")],
]


def _table_folder(spark, rows_of_files):
    """A folder of tables whose post_messages is itself a folder of several files."""
    data_dir = tempfile.mkdtemp(prefix="tables-")
    for n, rows in enumerate(rows_of_files):
        _write_batch(spark, data_dir, n, rows)
    parts = spark.read.parquet(data_dir + "/batch-*")
    parts.repartition(len(rows_of_files)).write.mode("overwrite").parquet(data_dir + "/post_messages.parquet")
    return data_dir, parts


def test_folded_batches_are_removed(spark):
    table = BatchTable(tempfile.mkdtemp(prefix="bounded-"), ["word"], "add")
    for n in range(13):
        table.write(spark.createDataFrame([("#aa", 1)], "word string, count bigint"), n)
        if n and n % 3 == 0:
            table.compact(spark, n)
        assert table.read(spark).first()["count"] == n + 1
    assert len(os.listdir(table.root)) <= 8


def _arrived(spark, rows):
    """Made-up messages (text, post time, broker time) in the topic's layout; a null text makes an unreadable body."""
    data = [(None, json.dumps({"user": "u", "text": t, "timestamp": ts}).encode() if t else b"{", "posts", 0, i,
             dt.datetime.fromisoformat(at + "+00:00"), 0) for i, (t, ts, at) in enumerate(rows)]
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def _run_script(*options):
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "submit_streams.py")
    few = {"PYSPARK_SUBMIT_ARGS": "--master local[4] --conf spark.sql.shuffle.partitions=2 pyspark-shell"}
    done = subprocess.run([sys.executable, script, *options], cwd=tempfile.mkdtemp(prefix="elsewhere-"), capture_output=True,
                          text=True, timeout=600, env=os.environ | few)
    assert done.returncode == 0, done.stderr[-2000:]


def test_submitted_script_resumes_and_reports(spark):
    src, tables = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="live-")
    options = ("--tables", tables, "--messages", src + "/*", "--max-per-trigger", "1", "--drain", "--report-every", "1", "--history")
    for n, rows in enumerate(BATCHES[:2]):
        _write_batch(spark, src, n, rows)
    _run_script(*options)
    for n, rows in enumerate(BATCHES[2:], start=2):
        _write_batch(spark, src, n, rows)
    _run_script(*options)
    reports = jobs.Sinks(tables).snapshot("reports")
    found = {r.report: json.loads(r.json) for r in reports.read(spark).collect()}
    assert [(x["word"], x["count"]) for x in found["trends"]] == [("#aa", 3), ("#bb", 2), ("#cc", 1)]
    assert len(found) == 6 and reports.newest(spark) > 1  # reports were also written while the jobs ran
    assert jobs.history_table(jobs.Sinks(tables)).read(spark).count() == 6


def test_rebuilt_history_counts_each_post_once(spark):
    root = tempfile.mkdtemp(prefix="rebuild-")
    data_dir, parts = _table_folder(spark, [BATCHES[0] * 3, BATCHES[1] + [("#aa", "soon")]])
    exported = spark.createDataFrame([("u", "#aa #bb", dt.datetime(2024, 1, 1, 0, 0, 10)), ("u ", "#aa", None)],
                                     "author string, text string, event_time timestamp")
    for _ in range(2):  # a rerun replaces
        tables = history.rebuild(spark, parts, exported, root)
        assert {r.word: r["count"] for r in tables["trends"].read(spark).collect()} == {"#aa": 4, "#bb": 1}
        assert tables["archive"].read(spark).groupBy("day").count().orderBy("day").collect() == [(None, 2), (dt.date(2024, 1, 1), 2)]
        assert [r.reason for r in tables["quarantine"].read(spark).collect()] == ["bad_timestamp"]
        assert tables["analytics_summary"].read(spark).first().total_mentions == 5
        assert tables["velocity_alerts"].read(spark).first().data[0].word == "#aa"
        assert tables["peak_hours"].read(spark).first().peak_count == 3
        assert [tuple(x) for x in tables["cooccurrence_summary"].read(spark).first().pairs] == [("#aa", "#bb", 1)]
