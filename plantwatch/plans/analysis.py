"""Batch analyses over the stored topic, registry, alert topic, metric
samples and inspections.  Each function takes a session and the folder of
tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.config import DEFAULT_CONFIG
from plantwatch.operators import alert_topic, delivery, health, ingest, outputs, registry, sensors, series, throughput
from plantwatch.plans.monitoring import readings, threshold_alerts, window_averages
from plantwatch.session import new_work_dir
from plantwatch.sources import stored_topic, stores, tables

CFG = DEFAULT_CONFIG


def deduped_readings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.readings_dedup(readings(spark, folder))


# --- readings topic -------------------------------------------------------

def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return deduped_readings(spark, folder)


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.key_payload_mismatch(tables.sensor_records(spark, folder))


def late_reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.late_reading_audit(tables.sensor_records(spark, folder), CFG.average_window, CFG.watermark_delay)


def partition_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return throughput.partition_throughput(tables.sensor_records(spark, folder))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return throughput.hot_key_report(tables.sensor_records(spark, folder), 10)


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    return throughput.heavy_hitter_keys(tables.sensor_records(spark, folder), 0.01)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings lost or repeated on their way to the topic, per producer, to know how far averages can be trusted."""
    return delivery.delivery_audit(tables.sensor_records(spark, folder), tables.record_producers(spark, folder))


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The valid readings published to a stored topic, read back from it."""
    path = f"{new_work_dir(spark, 'published')}/topic"
    stored_topic.topic_sink(path)(outputs.publish_readings(readings(spark, folder)), 0)
    return stored_topic.read_records(spark, path).select("key", "value", "timestamp")


def topic_repartition(spark: SparkSession, folder: str) -> DataFrame:
    """The readings topic copied into one with twice as many partitions, read back from the copy."""
    records = tables.sensor_records(spark, folder)
    twice = 2 * records.select("partition").distinct().count()
    return stored_topic.copy_topic(records, f"{new_work_dir(spark, 'topic-copy')}/topic", twice).select(
        "partition", "offset", "source_partition", "source_offset", "key", "value", "timestamp")


# --- per-sensor analyses --------------------------------------------------

def minute_rollups(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.minute_rollups(readings(spark, folder))


def sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_sessions(readings(spark, folder), "30 seconds")


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.reporting_gaps(readings(spark, folder), "60 seconds")


def type_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.type_value_profile(readings(spark, folder))


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.value_quantiles(readings(spark, folder))


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.approx_active_sensors(readings(spark, folder))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.stuck_sensors(deduped_readings(spark, folder), 20)


def spike_readings(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.spike_readings(deduped_readings(spark, folder), 4.0, 10)


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_drift(deduped_readings(spark, folder))


def sensor_baseline_clipped(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_baseline_clipped(deduped_readings(spark, folder), 3.0, 3)


def type_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.type_correlation(window_averages(spark, folder))


def clock_skew_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.clock_skew_by_sensor(readings(spark, folder), CFG.device_utc_offset)


def sensor_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_last_seen(readings(spark, folder))


def machine_type_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.machine_type_coverage(readings(spark, folder))


def inspection_context(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.inspection_context(tables.inspections(spark, folder), readings(spark, folder))


# --- registry -------------------------------------------------------------

def registry_current(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_current(tables.sensor_registry(spark, folder))


def unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return registry.unregistered_sensors(readings(spark, folder), registry_current(spark, folder))


def sensor_machine_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return registry.sensor_machine_mismatch(readings(spark, folder), registry_current(spark, folder))


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return registry.silent_sensors(readings(spark, folder), registry_current(spark, folder))


# --- alert topic ----------------------------------------------------------

def alert_topic_parse(spark: SparkSession, folder: str) -> DataFrame:
    return alert_topic.alert_topic_parse(tables.alert_records(spark, folder))


def alert_topic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return alert_topic.alert_topic_dedup(alert_topic_parse(spark, folder))


def alert_topic_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return alert_topic.alert_topic_episodes(alert_topic_dedup(spark, folder))


def alert_counts_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    return alert_topic.alert_counts_by_machine(tables.alert_records(spark, folder))


def alert_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether inspections confirm the sensors that raised alerts."""
    return alert_topic.alert_followup(alert_topic_dedup(spark, folder), tables.inspections(spark, folder))


def alert_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long alerts take from their window's close to the topic, per machine."""
    return alert_topic.alert_lag_report(tables.alert_records(spark, folder), tables.alert_appends(spark, folder))


def alert_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return outputs.alert_topic_records(threshold_alerts(spark, folder))


# --- health history -------------------------------------------------------

def health_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Machines' health per day beside the day before, to find those that wear out."""
    return health.health_daily_report(tables.health_log(spark, folder))


def health_history_compaction(spark: SparkSession, folder: str, files_per_date: int = 4) -> DataFrame:
    """Store the logged history as appends leave it, then rewrite it to one file per date."""
    root = new_work_dir(spark, "health-log")
    stores.store_history(tables.health_log(spark, folder).repartition(files_per_date), root)
    return stores.compact_history(spark, root)


def health_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The windows added to the logged history from the averages that the metrics store kept."""
    root = new_work_dir(spark, "health-log")
    stores.store_history(tables.health_log(spark, folder), root)
    scores = health.scores_from_samples(sample_dedup(spark, folder), CFG.metric_name, CFG.health)
    return stores.add_missing_scores(scores, root)


# --- metric samples -------------------------------------------------------

def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return series.metric_samples(window_averages(spark, folder), CFG.metric_name, CFG.device_utc_offset)


def remote_write_requests(spark: SparkSession, folder: str) -> DataFrame:
    return series.remote_write_batches(metric_samples(spark, folder))


def aligned_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.aligned_series(tables.series_samples(spark, folder), CFG.metric_name, 60_000, 300_000)


def machine_trends(spark: SparkSession, folder: str) -> DataFrame:
    return series.machine_trends(aligned_series(spark, folder))


def recent_machine_trends(spark: SparkSession, folder: str) -> DataFrame:
    return series.recent_machine_trends(tables.series_samples(spark, folder), CFG.metric_name)


def sample_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return series.sample_dedup(tables.series_samples(spark, folder))


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_cardinality(tables.series_samples(spark, folder))


def approx_label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return series.approx_label_cardinality(tables.series_samples(spark, folder))


def downsampled_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.downsampled_series(tables.series_samples(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_gaps(tables.series_samples(spark, folder), CFG.metric_name, 300_000)


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.stale_series(tables.series_samples(spark, folder), CFG.metric_name, 300_000)


def sample_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported samples into the store by metric and hour; returns what each hour holds."""
    path = new_work_dir(spark, "samples")
    stores.load_samples(sample_dedup(spark, folder), path)
    return stores.stored_hours(stores.read_samples(spark, path))
