"""Run the combined spike and 404 monitor as a service until it is stopped.

    python -m logpulse.streaming.service --bootstrap broker:9092 \\
        --ledger /shared/monitor/ledger --checkpoint /shared/monitor/checkpoint --feed /shared/monitor/feed

One query reads the topic once for both counts and writes every update batch to
the ledger, report texts next to it if wanted.  After each batch the five
running metrics are taken from the ledger; every second they are published as
one JSON line, for ``operators.feed`` and the dashboards to read.  SIGINT or
SIGTERM stops the service cleanly: the running batch finishes, and a restart
goes on with the same totals.
"""

from __future__ import annotations

import argparse
import json
import signal
import threading
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.metrics import fleet_snapshot
from logpulse.session import use_utc
from logpulse.sources.topic import DEFAULT_TOPIC, read_log_stream
from logpulse.streaming.monitor import current_monitor_windows, start_window_monitor
from logpulse.streaming.window_ledger import read_run, run_of


def running_metrics(spark: SparkSession, ledger_path: str, run_id: int) -> DataFrame:
    """The five running metrics of a run, in one row, as its ledger tells."""
    return fleet_snapshot(current_monitor_windows(read_run(spark, ledger_path, run_id)))


def publish_metrics(spark: SparkSession, feed_path: str, run_id: int, seq: int, metrics: Row) -> None:
    """Append one line to the run's feed."""
    line = json.dumps({"seq": seq, **metrics.asDict()})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{feed_path}/run_id={run_id}")


def run_monitor(records: DataFrame, ledger_path: str, checkpoint: str, *, feed_path: str | None = None,
                stop: threading.Event | None = None, publish_seconds: float = 1.0, **options) -> StreamingQuery:
    """Start the combined monitor and block until ``stop`` is set, it fails, or all is read that was asked for.

    With ``feed_path`` the running metrics are published every
    ``publish_seconds``; ``seq`` is the time in seconds, so it also rises over
    restarts.  ``options`` are those of ``start_window_monitor``.
    """
    spark, metrics = records.sparkSession, {}

    def refresh(run_id: int) -> None:
        metrics[run_id] = running_metrics(spark, ledger_path, run_id).first()

    query = start_window_monitor(records, ledger_path, checkpoint, name="traffic_monitor",
                                 after_batch=refresh if feed_path else None, **options)
    stop, seq = stop or threading.Event(), 0
    try:
        if feed_path:
            run_id = run_of(spark, checkpoint)
            metrics.setdefault(run_id, running_metrics(spark, ledger_path, run_id).first())
        ended = False
        while not ended:
            ended = stop.is_set() or query.awaitTermination(publish_seconds)
            if feed_path:
                seq = max(seq + 1, int(time.time()))
                publish_metrics(spark, feed_path, run_id, seq, metrics[run_id])
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"monitor failed: {query.exception()}")
    return query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--bootstrap", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--ledger", required=True, help="folder of per-batch window updates")
    parser.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    parser.add_argument("--reports", default=None, help="folder of per-batch report texts")
    parser.add_argument("--trigger", default="5 seconds")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--feed", default=None, help="folder of the metrics feed, one line a second")
    parser.add_argument("--processing-time", action="store_true", help="count by the time of reading, not the broker's")
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName("logpulse-monitor").getOrCreate())
    records = read_log_stream(spark, "kafka", topic=args.topic, startingOffsets=args.starting_offsets,
                              **{"kafka.bootstrap.servers": args.bootstrap})
    stop = threading.Event()
    for sig in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sig, lambda *_: stop.set())
    run_monitor(records, args.ledger, args.checkpoint, feed_path=args.feed, report_path=args.reports,
                trigger=args.trigger, processing_time=args.processing_time, stop=stop)


if __name__ == "__main__":
    main()
