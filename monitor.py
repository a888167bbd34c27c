"""Start the monitoring job: ``spark-submit --py-files plantwatch.zip monitor.py --root s3a://bucket/plantwatch ...``."""

from __future__ import annotations

import argparse

from plantwatch.session import build_session
from plantwatch.sources.remote_write import HttpTransport
from plantwatch.sources.stored_topic import stream_stored_topic, topic_sink
from plantwatch.sources.topics import read_topic
from plantwatch.streaming.job import JobOptions, JobPaths, MonitoringJob


def options(arguments: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--root", required=True, help="shared folder for the job's tables and checkpoints")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="brokers of the readings and alert topics")
    source.add_argument("--stored-topic", help="folder of a stored readings topic; alerts go to a stored topic below the root")
    parser.add_argument("--topic", default="sensor-metrics-data")
    parser.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    parser.add_argument("--partitions", type=int, help="partitions of the readings topic, to wait for the slowest of them")
    parser.add_argument("--metrics-url", help="remote-write address of the metrics store")
    parser.add_argument("--quiet", action="store_true", help="don't print average, alert and health lines")
    parser.add_argument("--once", action="store_true", help="process what the topic holds now, then stop")
    return parser.parse_args(arguments)


def main(arguments: list[str] | None = None) -> None:
    chosen = options(arguments)
    spark = build_session()

    def source():
        if chosen.stored_topic:
            return stream_stored_topic(spark, chosen.stored_topic, chosen.starting_offsets)
        return read_topic(spark, chosen.servers, chosen.topic, chosen.starting_offsets)

    job = MonitoringJob(spark, source, JobPaths(chosen.root), JobOptions(
        partitions=chosen.partitions, print_lines=not chosen.quiet, alert_servers=chosen.servers,
        alert_sink=topic_sink(f"{chosen.root}/alert_topic") if chosen.stored_topic else None,
        sample_transport=HttpTransport(chosen.metrics_url) if chosen.metrics_url else None))
    if chosen.once:
        job.run_available()
    else:
        job.start()
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
