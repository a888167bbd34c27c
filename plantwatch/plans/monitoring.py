"""Batch jobs of the monitoring pipeline over a stored readings topic.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Readings, averages, alerts and health scores are built by
the same operators the streaming job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.config import DEFAULT_CONFIG
from plantwatch.functions import text
from plantwatch.functions.timecols import floor_time
from plantwatch.operators import alerts as alert_ops
from plantwatch.operators import averages as avg_ops
from plantwatch.operators import health as health_ops
from plantwatch.operators import incidents
from plantwatch.operators import ingest as ingest_ops
from plantwatch.operators import report as report_ops
from plantwatch.session import new_work_dir
from plantwatch.sources import history
from plantwatch.sources import tables
from plantwatch.sources.stores import kept

CFG = DEFAULT_CONFIG


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings of the stored topic (see ``ingest.ingest_readings``)."""
    return ingest_ops.ingest_readings(tables.sensor_records(spark, folder), CFG.missing_value)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder)


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.rejected_readings(tables.sensor_records(spark, folder), CFG.missing_value)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.reject_reason_counts(tables.sensor_records(spark, folder))


def partition_quality(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.partition_quality(tables.sensor_records(spark, folder))


def window_averages(spark: SparkSession, folder: str) -> DataFrame:
    return avg_ops.window_averages(readings(spark, folder), CFG.average_window)


def sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    return avg_ops.sliding_averages(readings(spark, folder), "60 seconds", "10 seconds")


def pooled_sensor_groups(spark: SparkSession, folder: str) -> DataFrame:
    return avg_ops.pooled_sensor_groups(readings(spark, folder), CFG.average_window)


def health_penalties(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.health_penalties(window_averages(spark, folder), CFG.health)


def health_scores(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.health_scores(window_averages(spark, folder), CFG.health)


def fleet_health_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.fleet_health_distribution(health_scores(spark, folder))


def worst_machines_topk(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.worst_machines(health_scores(spark, folder), 10)


def machine_health_rank(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.machine_health_rank(health_scores(spark, folder))


def health_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return health_ops.health_status_transitions(health_scores(spark, folder))


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.threshold_alerts(window_averages(spark, folder), CFG.alerts)


def temperature_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The averages the alert rules read: the alerted type, NaN removed."""
    return alert_ops.alerted_averages(window_averages(spark, folder), CFG.alerts)


def alert_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The alert rules at thresholds from 85 to 105 degrees, to choose the setting before changing it."""
    return alert_ops.threshold_backtest(window_averages(spark, folder), range(85, 106), CFG.alerts)


def open_alerts_at_end(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.open_alerts_at_end(threshold_alerts(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.alert_episodes(window_averages(spark, folder), CFG.alerts)


def raw_threshold_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.raw_threshold_crossings(readings(spark, folder), CFG.alerts, CFG.average_window)


def alert_health_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert open with the machine's health score of the same health window."""
    averages = kept(window_averages(spark, folder), "averages")
    opens = alert_ops.threshold_alerts(averages, CFG.alerts).where(F.col("is_alert"))
    scores = health_ops.health_scores(averages, CFG.health)
    opens = opens.select("machine_id", "window_start", "avg_value",
                         floor_time(F.col("window_start"), CFG.health.window).alias("health_window_start"))
    s = scores.select("machine_id", F.col("window_start").alias("health_window_start"),
                      "score", "status", "n_metrics")
    return opens.join(s, ["machine_id", "health_window_start"], "left").select(
        "machine_id", "window_start", "avg_value", "health_window_start", "score", "status", "n_metrics")


def machine_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stretch of alerts and poor health of a machine, so that those on call get one case."""
    averages = kept(window_averages(spark, folder), "averages")
    return incidents.machine_incidents(
        alert_ops.alert_episodes(averages, CFG.alerts), health_ops.health_scores(averages, CFG.health))


def average_lines(spark: SparkSession, folder: str) -> DataFrame:
    return window_averages(spark, folder).select(text.average_line().alias("line"))


def alert_lines(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_alerts(spark, folder).select(text.alert_line().alias("line"))


def health_lines(spark: SparkSession, folder: str) -> DataFrame:
    return health_scores(spark, folder).select(text.health_line().alias("line"))


def machine_report(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.machine_report(readings(spark, folder), CFG.average_window, CFG.alerts, CFG.health)


def machine_status_upsert(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Health scores merged into the per-machine status table in time-ordered
    batches (the last batch is delivered twice); returns the final table."""
    scores = health_scores(spark, folder).cache()
    us = F.unix_micros("window_start")
    lo, hi = scores.select(F.min(us)).scalar(), scores.select(F.max(us)).scalar()
    sliced = scores.withColumn("_b", F.least(F.floor((us - lo) * n_batches / (hi - lo + 1)),
                                             F.lit(n_batches - 1)).cast("int"))
    work = new_work_dir(spark, "machine-status")
    for i in [*range(n_batches), n_batches - 1]:
        status = history.merge_status(sliced.where(F.col("_b") == i).drop("_b"), f"{work}/history", f"{work}/status")
    return status


def health_history(spark: SparkSession, folder: str) -> DataFrame:
    """Health scores stored in the date-partitioned history table; the job
    runs twice over the same input, and the table holds each score once."""
    path = f"{new_work_dir(spark, 'health-history')}/table"
    for _ in range(2):
        history.merge_scores(health_scores(spark, folder), path)
    return history.read_history(spark, path)
