"""The streaming jobs.

Each job reads the topic, extracts mentions with the batch operators, keeps a
running aggregate in Spark's state store (update mode, so a micro-batch emits
only the keys it changed), and hands each micro-batch to ``foreachBatch``.
The handler writes that batch's rows into the batch's own directory of a
`BatchTable` and a snapshot computed from the folded table.  Totals are set,
never added, so a retried batch overwrites itself and a drained stream equals
the batch result.  The pair job keeps no state: it adds each batch's own pair
counts.  Every query has its own checkpoint; errors in a handler fail it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.time import utc_hour
from tagpulse.operators import counts as C, extract, pairs, report_history, temporal
from tagpulse.sources.messages import decode_posts
from tagpulse.session import release_materialized
from tagpulse.sources.results import BatchTable, Snapshot

@dataclass
class Sinks:
    """Where the jobs keep their tables and checkpoints, and after how many micro-batches they compact a table."""

    root: str
    compact_every: int = 50

    def table(self, name: str, keys, mode: str, count_cols=("count",), time_cols=()) -> BatchTable:
        return BatchTable(f"{self.root}/{name}", keys, mode, count_cols, time_cols)

    def snapshot(self, name: str) -> Snapshot:
        return Snapshot(f"{self.root}/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _start(df: DataFrame, name: str, sinks: Sinks, handler, mode: str, trigger: dict):
    return (df.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", sinks.checkpoint(name))
            .foreachBatch(handler).trigger(**trigger).start())


def _each_batch(work, prepare=lambda batch: batch):
    """Wrap a handler: the prepared batch is computed once, an empty batch writes
    nothing, and intermediate copies made for the batch are removed after it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        try:
            if not rows.isEmpty():
                work(rows, batch_id)
        finally:
            rows.unpersist()
            release_materialized(batch.sparkSession)
    return handle


def _compact(table: BatchTable, sinks: Sinks, spark: SparkSession, batch_id: int) -> None:
    if batch_id and batch_id % sinks.compact_every == 0:
        table.compact(spark, batch_id)


def trends_table(sinks: Sinks) -> BatchTable:
    return sinks.table("trends", ["word"], "set")


def read_trends(spark: SparkSession, sinks: Sinks) -> DataFrame | None:
    """The trends table as readers see it: (word, count, rank, last_seen)."""
    folded = trends_table(sinks).read(spark)
    if folded is None:
        return None
    return C.rank_tags(folded.select("word", "count", "last_seen")).select("word", "count", "rank", "last_seen")


def stream_trends(messages: DataFrame, sinks: Sinks, trigger: dict | None = None) -> StreamingQuery:
    """Running mentions per tag; keeps ``trends`` and the ``analytics_summary`` snapshot."""
    spark = messages.sparkSession
    running = C.tag_activity(extract.mentions(decode_posts(messages)))
    table, summary = trends_table(sinks), sinks.snapshot("analytics_summary")

    @_each_batch
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        current = table.read(spark, upto=batch_id)
        summary.write(C.analytics_summary(current.select("word", "count")), batch_id)
        _compact(table, sinks, spark, batch_id)

    return _start(running, "trends", sinks, handle, "update", trigger or {"processingTime": "5 seconds"})


def windows_table(sinks: Sinks, name: str = "trending_windows") -> BatchTable:
    return sinks.table(name, ["word", "window_start"], "set")


def newest_table(sinks: Sinks, name: str = "velocity") -> BatchTable:
    """Each tag's two newest windows: one row per tag, however long the stream has run."""
    return sinks.table(f"{name}_newest", ["word"], "set")


def _moved_on(before: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The newest windows of the tags in a batch of new window totals."""
    rows = batch.select("word", "window_start", "window_count", F.lit(1).alias("_new"))
    if before is not None:
        known = before.join(batch.select("word").distinct(), "word", "left_semi")
        rows = rows.unionByName(known.select("word", F.inline("newest"), F.lit(0).alias("_new")))
    return temporal.newest_windows(rows.groupBy("word", "window_start").agg(F.max_by("window_count", "_new").alias("window_count")))


def stream_velocity(messages: DataFrame, sinks: Sinks, trigger: dict | None = None,
                    watermark: str | None = None, size: str = "60 seconds", slide: str = "30 seconds",
                    name: str = "velocity") -> StreamingQuery:
    """Running sliding-window counts; keeps ``trending_windows`` and ``velocity_alerts``.

    Without a watermark every window stays open and late posts still count; a
    watermark bounds the state and drops posts later than it.
    """
    spark = messages.sparkSession
    mention_rows = extract.mentions(decode_posts(messages)).where(F.col("event_time").isNotNull())
    if watermark:
        mention_rows = mention_rows.withWatermark("event_time", watermark)
    running = temporal.window_activity(mention_rows, size, slide)
    table = windows_table(sinks, "trending_windows" if name == "velocity" else f"{name}_windows")
    alerts = sinks.snapshot("velocity_alerts" if name == "velocity" else f"{name}_alerts")
    newest = newest_table(sinks, name)

    @_each_batch
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("recorded_at", F.current_timestamp()), batch_id)
        # The alerts need only each tag's two newest windows, so the window table isn't read.
        newest.write(_moved_on(newest.read(spark, upto=batch_id - 1), batch), batch_id)
        latest = newest.read(spark, upto=batch_id).select("word", F.inline("newest"))
        alerts.write(temporal.velocity_alerts(temporal.fastest_rising(temporal.velocity_previous(latest))), batch_id)
        _compact(table, sinks, spark, batch_id)
        _compact(newest, sinks, spark, batch_id)

    return _start(running, name, sinks, handle, "update", trigger or {"processingTime": "30 seconds"})


def hourly_table(sinks: Sinks) -> BatchTable:
    return sinks.table("hourly_stats", ["hour", "word"], "set")


def stream_peak_hours(messages: DataFrame, sinks: Sinks, trigger: dict | None = None) -> StreamingQuery:
    """Running hour-of-day counts; keeps ``hourly_stats`` and the ``peak_hours`` snapshot."""
    spark = messages.sparkSession
    timed = extract.mentions(decode_posts(messages)).where(F.col("event_time").isNotNull())
    running = (timed.groupBy(utc_hour(F.col("event_time")).alias("hour"), "word")
               .agg(F.count(F.lit(1)).alias("count"), F.max("event_time").alias("last_updated")))
    table, peak = hourly_table(sinks), sinks.snapshot("peak_hours")

    @_each_batch
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        current = table.read(spark, upto=batch_id)
        peak.write(temporal.peak_hours(temporal.hour_profile(temporal.hour_totals(current))), batch_id)
        _compact(table, sinks, spark, batch_id)

    return _start(running, "peak_hours", sinks, handle, "update", trigger or {"processingTime": "60 seconds"})


def pairs_table(sinks: Sinks) -> BatchTable:
    return sinks.table("cooccurrence", ["tag_a", "tag_b"], "add", time_cols=("last_seen",))


def stream_pairs(messages: DataFrame, sinks: Sinks, trigger: dict | None = None, k: int = 10) -> StreamingQuery:
    """Pair counts added batch by batch; keeps ``cooccurrence`` and its top-k snapshot.

    Pairs are formed inside each post, so the query itself holds no state;
    each batch writes its own pair counts, which readers add up.
    """
    spark = messages.sparkSession
    post_pairs = pairs.tag_pairs(decode_posts(messages), key=(), keep=("event_time",))
    table, top = pairs_table(sinks), sinks.snapshot("cooccurrence_summary")

    def handle(counted: DataFrame, batch_id: int) -> None:
        table.write(counted, batch_id)
        current = table.read(spark, upto=batch_id)
        leaders = pairs.top_pairs(current.select("tag_a", "tag_b", "count"), k)
        top.write(pairs.pair_list(leaders), batch_id)
        _compact(table, sinks, spark, batch_id)

    return _start(post_pairs, "pairs", sinks, _each_batch(handle, prepare=pairs.pair_activity), "append", trigger or {"processingTime": "15 seconds"})


def history_table(sinks: Sinks) -> BatchTable:
    return sinks.table("report_history", ["day", "report"], "set")


def stream_report_history(messages: DataFrame, sinks: Sinks, trigger: dict | None = None) -> StreamingQuery:
    """Keeps ``report_history``: the six dashboard reports as they stood at the end of each day of arrival.

    Each micro-batch adds its counts to those of its days, then rewrites the
    reports of these and all later days; earlier days stay as they are.
    """
    spark = messages.sparkSession
    counts = {name: sinks.table(f"arrived_{name}", ["day", *keys], "add", time_cols=("last_seen",) if name == "tags" else ())
              for name, keys in report_history.KEYS.items()}
    reports = history_table(sinks)

    @_each_batch
    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, rows in report_history.day_counts(batch).items():
            counts[name].write(rows, batch_id)
        so_far = {name: table.read(spark, upto=batch_id) for name, table in counts.items()}
        first = batch.agg(F.min("day")).first()[0]
        days = sorted(r.day for r in so_far["messages"].where(F.col("day") >= first).select("day").collect())
        reports.write(report_history.reports_at(so_far, days), batch_id)
        for table in (*counts.values(), reports):
            _compact(table, sinks, spark, batch_id)

    return _start(report_history.arrivals(messages), "report_history", sinks, handle, "append",
                  trigger or {"processingTime": "60 seconds"})


def rates_table(sinks: Sinks) -> BatchTable:
    return sinks.table("ingest_rate", ["window_start"], "set")


def stream_ingest_rate(messages: DataFrame, sinks: Sinks, interval: str = "5 seconds",
                       trigger: dict | None = None) -> StreamingQuery:
    """Running messages per interval of broker time, every message counted."""
    spark = messages.sparkSession
    running = temporal.interval_rates(messages.select("timestamp"), interval)
    table = rates_table(sinks)

    @_each_batch
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        _compact(table, sinks, spark, batch_id)

    return _start(running, "ingest_rate", sinks, handle, "update", trigger or {"processingTime": "5 seconds"})


def raw_copy(messages: DataFrame, sinks: Sinks, trigger: dict | None = None) -> StreamingQuery:
    """Copy the topic's messages unchanged into a Parquet folder (exactly once)."""
    return (messages.select("partition", "offset", "value", "timestamp").writeStream
            .queryName("raw_messages").format("parquet")
            .option("path", f"{sinks.root}/raw_messages")
            .option("checkpointLocation", sinks.checkpoint("raw_messages"))
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_all(spark: SparkSession, make_messages, sinks: Sinks, triggers: dict | None = None,
            drain: bool = False, meanwhile: Callable[[], None] | None = None, history: bool = False) -> list[StreamingQuery]:
    """Start the four jobs, and with ``history`` `stream_report_history`, each on its own trigger and checkpoint, and wait.

    Live, this returns when any of them stops, after stopping the rest,
    and raises that query's error; other streams of the session don't matter.
    With ``drain`` every query runs until the input is used up, and the first
    error is raised.  ``meanwhile`` is called about once a second; an error in it ends the jobs.
    """
    triggers = triggers or {}
    queries = [
        stream_trends(make_messages(), sinks, triggers.get("trends")),
        stream_velocity(make_messages(), sinks, triggers.get("velocity")),
        stream_peak_hours(make_messages(), sinks, triggers.get("peak_hours")),
        stream_pairs(make_messages(), sinks, triggers.get("pairs")),
    ]
    if history:
        queries.append(stream_report_history(make_messages(), sinks, triggers.get("report_history")))
    try:
        while (any if drain else all)(q.isActive for q in queries) and not any(q.exception() for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(1)
            if meanwhile:
                meanwhile()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries
