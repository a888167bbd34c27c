"""The continuous monitoring job: raw readings to averages, alerts, health
scores, metric samples, reject reports and console lines.

Parsing is the expensive step, so it runs once: the first query writes every
record with its validation result to an exactly-once file table.  Averages
and health read that table as a stream under the event-time watermark (the
health windows chain on the average windows in the same query, so they close
as soon as the readings' watermark passes them).  A job that waits for the
slowest partition takes both from its gate instead.  Alerts and samples read the
table of closed averages.  Every query has its own checkpoint; restarting
any of them resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantwatch.config import DEFAULT_CONFIG, MonitoringConfig
from plantwatch.functions import text
from plantwatch.operators import ingest, outputs
from plantwatch.operators.averages import window_averages
from plantwatch.operators.series import labels_text
from plantwatch.session import make_folder, shuffle_partitions
from plantwatch.schemas import AVERAGE_COLUMNS, HEALTH_COLUMNS, READING_COLUMNS, REJECT_COLUMNS
from plantwatch.sources import remote_write
from plantwatch.streaming import alerts as stream_alerts
from plantwatch.streaming import pipeline
from plantwatch.streaming.alignment import PartitionGate

CLASSIFIED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
])
AVERAGES_SCHEMA = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("last_ts", T.TimestampNTZType()),
])
HEALTH_SCHEMA = T.StructType([
    T.StructField("machine_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_metrics", T.LongType()),
    T.StructField("date", T.DateType()),
])
TABLE_SCHEMAS = {"classified": CLASSIFIED_SCHEMA, "averages": AVERAGES_SCHEMA, "health": HEALTH_SCHEMA}

CLASSIFIED_COLUMNS = ["key", "partition", "offset", "event_time", "payload", "reason", "sensor_id", "machine_id",
                      "sensor_type", "value", "reading_ts"]


@dataclass
class JobPaths:
    """Tables and checkpoints of one deployment, below one shared root."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass
class JobOptions:
    """``alert_sink`` publishes keyed alert records, given with the number of their micro-batch; ``alert_servers``
    names a broker instead.  ``partitions``: how many the topic has, to wait for the slowest of them; without it, the
    watermark follows the fastest, and readings of partitions that lag behind are dropped as late.
    ``state_partitions``: how many stores each query spreads its state over, fixed when it first starts; without it,
    the session's shuffle partitions.  Every store is opened and saved in every micro-batch, however little it holds."""

    cfg: MonitoringConfig = DEFAULT_CONFIG
    partitions: int | None = None
    state_partitions: int | None = None
    trigger: dict = field(default_factory=lambda: {"processingTime": "5 seconds"})
    sample_transport: object | None = None
    alert_servers: str | None = None
    alert_sink: Callable[[DataFrame, int], None] | None = None
    print_lines: bool = True


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent append: a retried micro-batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")


def _print_lines(lines: DataFrame) -> None:
    """Print each line where its task runs, to the executor's standard output."""
    def write(rows):
        for row in rows:
            print(row.line, flush=True)

    lines.foreachPartition(write)


def read_batch_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch")


class MonitoringJob:
    """Builds and starts the job's queries; ``start`` returns their handles."""

    def __init__(self, spark: SparkSession, source: Callable[[], DataFrame], paths: JobPaths,
                 options: JobOptions = JobOptions()):
        self.spark, self.source, self.paths, self.opt = spark, source, paths, options
        pipeline.use_rocksdb_state(spark)
        self.gate = PartitionGate(spark, paths.table("in_step"), options.partitions, options.cfg) \
            if options.partitions else None

    # -- stream definitions ---------------------------------------------------

    def _stream_table(self, name: str, schema) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.paths.table(name))

    def classified_stream(self) -> DataFrame:
        return self._stream_table("classified", self._schema("classified"))

    def _schema(self, name: str):
        return TABLE_SCHEMAS[name]

    def readings_stream(self) -> DataFrame:
        readings = self.classified_stream().where(F.col("reason").isNull())
        return readings.select(*READING_COLUMNS).withWatermark("event_time", self.opt.cfg.watermark_delay)

    def averages_with_window(self) -> DataFrame:
        return window_averages(self.readings_stream(), self.opt.cfg.average_window, keep_window=True)

    def _closed_by_gate(self, name: str) -> DataFrame:
        """The rows of windows that all partitions have passed, as a stream."""
        make_folder(self.spark, self.gate.table(name))
        return self.spark.readStream.schema(self._schema(name)).option("recursiveFileLookup", "true") \
            .parquet(self.gate.table(name))

    def averages_stream(self) -> DataFrame:
        return self._stream_table("averages", self._schema("averages"))

    # -- queries -----------------------------------------------------------------

    def _start(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by=None,
               foreach: Callable | None = None, stateful: bool = False) -> StreamingQuery:
        w = df.writeStream.queryName(name).option("checkpointLocation", self.paths.checkpoint(name)) \
            .outputMode("append").trigger(**self.opt.trigger)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.foreachBatch(foreach) if foreach is not None else w.format(fmt).option("path", self.paths.table(name))
        with shuffle_partitions(self.spark, self.opt.state_partitions if stateful else None):
            return w.start()

    def start_classify(self) -> StreamingQuery:
        cls = ingest.classified(self.source(), self.opt.cfg.missing_value)
        # Valid rows do not need their text again; rejects keep it for quarantine.
        cls = cls.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        return self._start(cls.select(*CLASSIFIED_COLUMNS), "classified")

    def start_rejects(self) -> StreamingQuery:
        rej = self.classified_stream().where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        return self._start(rej, "rejects")

    def start_averages(self) -> StreamingQuery:
        if self.gate:
            return self._start(self._closed_by_gate("averages"), "averages")
        return self._start(self.averages_with_window().select(*AVERAGE_COLUMNS), "averages", stateful=True)

    def start_health(self) -> StreamingQuery:
        health = self._closed_by_gate("health") if self.gate else pipeline.stream_health_scores(
            self.averages_with_window(), self.opt.cfg.health)
        return self._start(pipeline.with_history_date(health), "health", partition_by=["date"], stateful=not self.gate)

    def start_alerts(self) -> StreamingQuery:
        al = stream_alerts.stream_threshold_alerts(self.averages_stream(), self.opt.cfg.alerts)
        table, opt = self.paths.table("alerts"), self.opt

        def deliver(batch: DataFrame, batch_id: int) -> None:
            # One task per machine keeps its alerts in window order on the topic.
            batch = batch.repartition("machine_id").sortWithinPartitions("machine_id", "window_start").persist()
            if opt.alert_sink:
                opt.alert_sink(outputs.alert_topic_records(batch).withColumnRenamed("window_start", "timestamp"), batch_id)
            if opt.alert_servers:
                from plantwatch.sources.kafka import with_window_header, write_records
                write_records(with_window_header(outputs.alert_topic_records(batch)), opt.alert_servers,
                              opt.cfg.alert_topic)
            _write_batch(batch, table, batch_id)
            if opt.print_lines:
                _print_lines(batch.select(text.alert_line().alias("line")))
            batch.unpersist()

        return self._start(al, "alerts", foreach=deliver, stateful=True)

    def start_samples(self) -> StreamingQuery:
        samples = pipeline.stream_samples(self.averages_stream(), self.opt.cfg)
        table, transport = self.paths.table("samples"), self.opt.sample_transport

        def deliver(batch: DataFrame, batch_id: int) -> None:
            if transport is not None:
                remote_write.deliver_samples(batch, transport)
            _write_batch(batch, table, batch_id)

        return self._start(samples, "samples", foreach=deliver)

    def start_lines(self) -> list[StreamingQuery]:
        """Average and health lines (alert lines print with the alerts)."""
        out = []
        for kind, table, line in (("average", "averages", text.average_line()),
                                  ("health", "health", text.health_line())):
            lines = self._stream_table(table, self._schema(table)).select(
                F.lit(kind).alias("kind"), line.alias("line"))
            target, show = self.paths.table(f"lines_{kind}"), self.opt.print_lines

            def deliver(batch: DataFrame, batch_id: int, target=target, show=show) -> None:
                _write_batch(batch, target, batch_id)
                if show:
                    _print_lines(batch.select("line"))

            out.append(self._start(lines, f"lines_{kind}", foreach=deliver))
        return out

    # -- stages in dependency order ----------------------------------------------

    def start_readings_dedup(self) -> StreamingQuery:
        """Unique readings, with copy state bounded by the event-time horizon."""
        return self._start(pipeline.stream_readings_dedup(self.source(), "10 minutes", self.opt.cfg),
                           "readings_dedup", stateful=True)

    def start_gate(self) -> StreamingQuery:
        """Set late readings aside and close the windows of the others once all partitions have passed them."""
        columns = [c for c in CLASSIFIED_COLUMNS if c not in ("key", "payload")]

        return self._start(self.classified_stream().select(*columns), "in_step", foreach=self.gate.deliver)

    def finish(self, stages: int | None = None) -> None:
        """After the topic's end: let all windows close, and run the later stages once more."""
        self.gate.close()
        self.run_available(stages)

    def stages(self) -> list[Callable[[], list[StreamingQuery]]]:
        return [
            lambda: [self.start_classify()],
            *([lambda: [self.start_gate()]] if self.gate else []),
            lambda: [self.start_rejects(), self.start_averages(), self.start_health()],
            lambda: [self.start_alerts(), self.start_samples(), *self.start_lines()],
        ]

    def start(self) -> list[StreamingQuery]:
        """Start every query for continuous running and return at once.

        Later queries read the tables of earlier ones, so these exist, empty,
        before anything starts.
        """
        for name in TABLE_SCHEMAS:
            make_folder(self.spark, self.paths.table(name))
        return [query for stage in self.stages() for query in stage()]

    def run_available(self, stages: int | None = None, extra=None) -> None:
        """Process everything the source holds now, stage after stage, and stop.

        ``extra`` optionally starts one more query (given the job) after them.
        """
        saved = self.opt.trigger
        self.opt.trigger = {"availableNow": True}
        todo = list(self.stages()[:stages])
        if extra is not None:
            todo.append(lambda: [extra(self)])
        try:
            for stage in todo:
                for q in stage():
                    q.awaitTermination()
                    if q.exception():
                        raise q.exception()
        finally:
            self.opt.trigger = saved


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Distinct (metric, labels, value, ts_ms); maps cannot be compared, so
    their sorted text stands in for them."""
    keyed = samples.withColumn("_k", labels_text(F.col("labels")))
    return keyed.dropDuplicates(["metric", "_k", "value", "ts_ms"]).drop("_k")


def job_outputs(spark: SparkSession, paths: JobPaths, names=("averages", "alerts", "health", "samples", "rejects")) \
        -> dict[str, DataFrame]:
    """The job's delivered rows, per output."""
    read = {
        "averages": lambda table: spark.read.parquet(table).select(*AVERAGE_COLUMNS),
        "alerts": lambda table: read_batch_table(spark, table),
        "health": lambda table: spark.read.parquet(table).select(*HEALTH_COLUMNS, "date"),
        "samples": lambda table: distinct_samples(read_batch_table(spark, table)),
        "rejects": lambda table: spark.read.parquet(table).select(*REJECT_COLUMNS),
    }
    return {name: read[name](paths.table(name)) for name in names}
