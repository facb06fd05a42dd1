"""Run the streaming jobs and keep the dashboard reports fresh.

    python -m tagpulse.streaming --tables /data/live --messages /data/topic --drain

Reports are written to ``<tables>/reports``, every ``--report-every`` seconds while the jobs
run and, with ``--drain``, once more when the input is used up.  Each writing is complete
before readers see it.  A restart goes on from the checkpoints below ``--tables``.  An error in any
job ends the script with that error.  Without ``spark.checkpoint.dir``, intermediate copies go below ``--tables`` too.
"""

from __future__ import annotations

import argparse
import time

from tagpulse.plans.live import publish_reports
from tagpulse.plans.streams import DRAIN
from tagpulse.session import build_session
from tagpulse.streaming import jobs
from tagpulse.streaming.source import message_stream


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--tables", required=True, help="shared folder for result tables and checkpoints")
    parser.add_argument("--messages", help="folder of message files to read as a stream")
    parser.add_argument("--servers", help="Kafka bootstrap servers, instead of --messages")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--max-per-trigger", type=int, help="offsets or files in one micro-batch")
    parser.add_argument("--report-every", type=float, default=60, help="seconds between reports while the jobs run")
    parser.add_argument("--history", action="store_true", help="also keep the reports as they stood at the end of each day")
    parser.add_argument("--drain", action="store_true", help="stop when the input is used up, then write the reports")
    given = parser.parse_args(args)
    if not given.messages and not given.servers:
        parser.error("give --messages or --servers")
    root = given.tables.rstrip("/")
    spark = build_session(checkpoint_dir=f"{root}/_work")
    kafka = {"kafka.bootstrap.servers": given.servers} if given.servers else None
    sinks = jobs.Sinks(root)
    triggers = {name: DRAIN for name in ("trends", "velocity", "peak_hours", "pairs", "report_history")} if given.drain else None
    last = time.monotonic()

    def report() -> None:
        nonlocal last
        if time.monotonic() - last >= given.report_every:
            publish_reports(spark, sinks)
            last = time.monotonic()

    jobs.run_all(spark, lambda: message_stream(spark, given.messages, kafka, given.topic, max_per_trigger=given.max_per_trigger),
                 sinks, triggers, drain=given.drain, meanwhile=report, history=given.history)
    if given.drain:
        publish_reports(spark, sinks)


if __name__ == "__main__":
    main()
