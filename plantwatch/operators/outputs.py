"""Records for the message topics: readings replay and alert events.

Values are UTF-8 JSON built by ``to_json`` in the JVM; keys keep a sensor's
readings, or a machine's alerts, in one topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import iso_local_text


def _utf8(c):
    return F.encode(c, "UTF-8")


def publish_readings(readings: DataFrame) -> DataFrame:
    """Keyed JSON records that parse back to the same readings.

    NaN travels as the string "NaN", which the reading rules accept.
    """
    value = F.when(F.isnan("value"), F.parse_json(F.lit('"NaN"'))).otherwise(F.col("value").cast("variant"))
    payload = F.to_json(F.struct(
        F.col("sensor_id").alias("sensorId"),
        F.col("machine_id").alias("machineId"),
        F.col("sensor_type").alias("type"),
        value.alias("value"),
        iso_local_text(F.col("reading_ts"), keep_zero_seconds=True).alias("timestamp"),
    ))
    return readings.select(
        _utf8(F.concat(F.col("sensor_id"), F.lit("-"), F.col("sensor_type"))).alias("key"),
        _utf8(payload).alias("value"),
        F.col("event_time").alias("timestamp"),
    )


def alert_topic_records(alerts: DataFrame) -> DataFrame:
    """Alert events as records keyed by machine; window_start travels beside
    the value so consumers can drop repeats."""
    payload = F.to_json(F.struct(
        F.col("machine_id").alias("machineId"),
        F.col("sensor_id").alias("sensorId"),
        F.col("sensor_type").alias("type"),
        F.col("avg_value").alias("temperatureValue"),
        F.col("is_alert").alias("isAlertState"),
        F.col("message").alias("message"),
    ))
    return alerts.select(_utf8(F.col("machine_id")).alias("key"), _utf8(payload).alias("value"), "window_start")
