"""Stored tables of the telemetry domain, one Parquet file or folder each.

Readers select only the documented columns, so Catalyst prunes the scan and
pushes later filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.schemas import RAW_RECORD

_COLUMNS = {
    "sensor_records": [f.name for f in RAW_RECORD.fields],
    "alert_records": [f.name for f in RAW_RECORD.fields],
    "sensor_registry": ["sensor_id", "machine_id", "sensor_type", "registered_at"],
    "series_samples": ["metric", "labels", "value", "ts_ms"],
    "inspections": ["inspection_id", "sensor_id", "machine_id", "inspected_at", "faulty", "note"],
    "alert_appends": ["topic", "partition", "offset", "appended_at"],
    "health_log": ["machine_id", "window_start", "score", "status", "n_metrics", "written_at"],
    "record_producers": ["topic", "partition", "offset", "producer_id", "producer_seq"],
    "events": ["event_id", "ts", "user_id", "event_type", "value", "props"],
}


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan that yields fewer tasks than the cluster has cores.

    Parsing is CPU-bound per record; a small table stored as one row group
    would otherwise be parsed by a single task.  Large inputs already yield
    many splits, so they pass through untouched and no shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its documented columns."""
    df = spark.read.parquet(table_path(folder, name))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


def sensor_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, folder, "sensor_records")


def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic as written by the alert job."""
    return read_table(spark, folder, "alert_records")


def sensor_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_registry")


def series_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_samples")


def inspections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inspections")


def alert_appends(spark: SparkSession, folder: str) -> DataFrame:
    """When the brokers logged each record of the alert topic."""
    return read_table(spark, folder, "alert_appends")


def record_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Which producer sent each record of the readings topic, and the number that it gave the reading."""
    return read_table(spark, folder, "record_producers")


def health_log(spark: SparkSession, folder: str) -> DataFrame:
    """Health scores as earlier runs appended them."""
    return read_table(spark, folder, "health_log")


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
