"""Streaming building blocks: watermarked readings, closed-window averages,
chained health windows, samples, rejects and deduplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.config import DEFAULT_CONFIG, HealthRules, MonitoringConfig
from plantwatch.functions import rules as rule_exprs
from plantwatch.functions.timecols import interval_micros, utc_date
from plantwatch.operators import averages as avg_ops
from plantwatch.operators import ingest
from plantwatch.operators import series as series_ops
from plantwatch.schemas import AVERAGE_COLUMNS, HEALTH_COLUMNS, READING_COLUMNS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keyed processor state needs the RocksDB state store.

    Counting the stored rows would look every key up again before it is written or removed.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def stream_readings(records: DataFrame, cfg: MonitoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid readings with the event-time watermark attached."""
    return ingest.ingest_readings(records, cfg.missing_value).withWatermark("event_time", cfg.watermark_delay)


def stream_window_averages(records: DataFrame, cfg: MonitoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Averages of closed windows (append mode), keeping the window column
    for chained windows."""
    return avg_ops.window_averages(stream_readings(records, cfg), cfg.average_window, keep_window=True)


def stream_health_scores(averages_with_window: DataFrame, health: HealthRules = HealthRules()) -> DataFrame:
    """Health per machine and health window, chained on the average windows.

    The average's window column carries its event time (window end minus a
    microsecond), so each average lands in the health window holding its
    window_start.
    """
    pen = averages_with_window.withColumn(
        "penalty", rule_exprs.penalty(F.col("sensor_type"), F.col("avg_value"), health.penalty_rules))
    agg = pen.groupBy("machine_id", F.window(F.col("window"), health.window).alias("hw")).agg(
        F.sum("penalty").alias("_charged"), F.count(F.lit(1)).alias("n_metrics"))
    score = F.greatest(F.lit(float(health.floor_score)), F.lit(float(health.base_score)) - F.col("_charged"))
    return agg.select(
        "machine_id", F.col("hw.start").alias("window_start"), F.col("hw.end").alias("window_end"),
        score.alias("score"), rule_exprs.status(score, health.status_bands, health.lowest_status).alias("status"),
        "n_metrics").select(*HEALTH_COLUMNS)


def averages_only(averages_with_window: DataFrame) -> DataFrame:
    return averages_with_window.select(*AVERAGE_COLUMNS)


def stream_samples(averages_with_window: DataFrame, cfg: MonitoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return series_ops.metric_samples(averages_with_window, cfg.metric_name, cfg.device_utc_offset)


def stream_rejects(records: DataFrame, cfg: MonitoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stateless: every record judged alone."""
    return ingest.rejected_readings(records, cfg.missing_value)


def stream_readings_dedup(records: DataFrame, horizon: str = "10 minutes",
                          cfg: MonitoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop producer-retry copies while streaming, with bounded state.

    A copy group's state is dropped once the watermark (latest event time
    minus the job's delay) is ``horizon`` past its event time.  Since the
    event time is part of the copy key, a watermark delay of horizon plus
    the job's delay expresses exactly that.
    """
    delay_us = interval_micros(horizon) + interval_micros(cfg.watermark_delay)
    readings = ingest.ingest_readings(records, cfg.missing_value) \
        .withWatermark("event_time", f"{delay_us // 1000} milliseconds")
    keys = ["sensor_id", "machine_id", "sensor_type", "value", "reading_ts", "event_time"]
    return readings.dropDuplicates(keys).select(*READING_COLUMNS)


def with_history_date(scores: DataFrame) -> DataFrame:
    return scores.withColumn("date", utc_date(F.col("window_start")))
