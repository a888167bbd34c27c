"""Windows over topic partitions that are read at different speeds, closed in step.

Spark keeps one event-time watermark for a whole stream.  After an outage, a
partition that is read quickly would move it past the readings that slower
partitions still hold, and these would be dropped as late.  The gate keeps one
clock for each partition, the greatest record time it has delivered, and does
two things with them:

- a reading is late only if its window had closed by its own partition's clock;
  such readings are set aside;
- a window closes once the slowest partition has passed it.  Any reading of it
  that comes later is late in its own partition too, so a closed window is
  complete: it is averaged once, from the stored readings, and needs no state.

Every micro-batch writes its readings by minute of event time and later reads
back only the minutes of the windows that it closes: a backlog is never rewritten.
Health windows are scored in the same way from the stored averages.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.config import DEFAULT_CONFIG, MonitoringConfig
from plantwatch.functions.timecols import floor_time, interval_micros
from plantwatch.operators import ingest
from plantwatch.operators.averages import window_averages
from plantwatch.operators.health import health_scores
from plantwatch.operators.sequence import max_before_position
from plantwatch.schemas import READING_COLUMNS
from plantwatch.session import list_names, make_folder, move_folder, path_exists

_MINUTE = 60_000_000
_AVERAGES = "machine_id string, sensor_type string, window_start timestamp, avg_value double, batch long, minute long"
_JUDGED = ("partition int, offset long, sensor_id string, machine_id string, sensor_type string, value double, "
           "reading_ts timestamp_ntz, event_time timestamp, window_start timestamp, seen_max timestamp, "
           "lateness_ms long, batch long, late boolean, minute long")


@dataclass
class PartitionGate:
    """Judges the micro-batches of classified records, given to ``deliver`` in order, and closes windows over them.

    ``partitions`` is the number of partitions of the topic: until each has
    delivered a record, none is known to have passed any time, and no window
    closes.  All state lies in tables below ``root``, one folder per batch, so
    a repeated batch finds what its first attempt found.  The tables ``averages``
    and ``health`` have the rows of closed windows.
    """

    spark: SparkSession
    root: str
    partitions: int
    cfg: MonitoringConfig = DEFAULT_CONFIG

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.table(table)}/batch={batch_id:012d}"

    def _clocks(self, batch_id: int) -> DataFrame:
        """``partition`` and ``clock`` (epoch microseconds) after a batch; one row per partition of the topic."""
        folder = self._folder("clocks", batch_id)
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], "partition int, clock long")
        return self.spark.read.parquet(folder)

    def _reached(self, clocks: DataFrame) -> int | None:
        """The time that all partitions have reached."""
        n, slowest = clocks.agg(F.count("*"), F.min("clock")).first()
        return slowest if n >= self.partitions else None

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        before = self._clocks(batch_id - 1)
        now = F.unix_micros("event_time")
        after = before.union(batch.groupBy("partition").agg(F.max(now))).groupBy("partition").agg(
            F.max("clock").alias("clock"))
        after.coalesce(1).write.mode("overwrite").parquet(self._folder("clocks", batch_id))

        seen = max_before_position(batch, ["partition"], "offset", "event_time", "seen_max").join(
            F.broadcast(before), "partition", "left").withColumn(
            "seen_max", F.greatest("seen_max", F.timestamp_micros("clock"))).where("reason is null")
        judged = ingest.with_lateness(seen, self.cfg.average_window, self.cfg.watermark_delay)
        judged.select(*READING_COLUMNS, "window_start", "seen_max", "lateness_ms", "late",
                      F.floor(now / _MINUTE).alias("minute")).write.mode("overwrite") \
            .partitionBy("late", "minute").parquet(self._folder("judged", batch_id))
        self._close_windows(batch_id, self._reached(before), self._reached(self._clocks(batch_id)))

    def close(self) -> None:
        """Close every window that is left once the topic has ended."""
        done = [int(name.split("=")[1]) for name in list_names(self.spark, f"{self.root}/clocks")]
        clocks = self._clocks(max(done, default=-1))
        last = clocks.agg(F.max("clock")).first()[0]
        if last is not None:
            beyond = last + interval_micros(self.cfg.health.window) + 2 * interval_micros(self.cfg.watermark_delay)
            self._close_windows(max(done) + 1, self._reached(clocks), beyond)

    def judged(self) -> DataFrame:
        """All readings so far; ``late`` ones were set aside, with their partition's clock (``seen_max``) at that time."""
        make_folder(self.spark, f"{self.root}/judged")
        return self.spark.read.schema(_JUDGED).parquet(f"{self.root}/judged")

    def _close_windows(self, batch_id: int, before: int | None, after: int | None) -> None:
        """Write the rows of the windows that all partitions passed while the slowest went from ``before`` to ``after``."""
        if after is None:
            return
        delay, cfg = interval_micros(self.cfg.watermark_delay), self.cfg

        def closing(rows: DataFrame, time: str, width: str) -> DataFrame:
            step = interval_micros(width)
            end = F.unix_micros(floor_time(F.col(time), width)) + F.lit(step)
            found = rows.where((F.col("batch") <= batch_id) & (end <= after - delay)
                               & (F.col("minute") <= (after - delay) // _MINUTE))
            if before is None:
                return found
            return found.where((end > before - delay) & (F.col("minute") >= (before - delay - step) // _MINUTE))

        readings = closing(self.judged().where(~F.col("late")), "event_time", cfg.average_window)
        minute = F.floor(F.unix_micros("window_start") / _MINUTE)
        self._add("averages", batch_id, window_averages(readings, cfg.average_window).withColumn("minute", minute), "minute")
        averages = self.spark.read.schema(_AVERAGES).parquet(self.table("averages"))
        self._add("health", batch_id, health_scores(closing(averages, "window_start", cfg.health.window), cfg.health))

    def _add(self, table: str, batch_id: int, rows: DataFrame, *partition_by: str) -> None:
        """Write a batch's part of a table, unless an earlier attempt has; readers of the stream see it whole, once."""
        target = self._folder(table, batch_id)
        if path_exists(self.spark, target):
            return
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(staged)
        make_folder(self.spark, self.table(table))
        move_folder(self.spark, staged, target)
