"""Schemas of the frames the operators exchange."""

from pyspark.sql import types as T

# A raw topic record, as a stream source delivers it.
RAW_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

READINGS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("event_time", T.TimestampType()),
])

READING_COLUMNS = [f.name for f in READINGS.fields]

REJECT_COLUMNS = ["partition", "offset", "payload", "reason", "event_time"]

AVERAGE_COLUMNS = [
    "machine_id", "sensor_type", "window_start", "window_end",
    "sensor_id", "avg_value", "n_readings", "last_ts",
]

ALERT_COLUMNS = [
    "machine_id", "sensor_id", "sensor_type", "avg_value",
    "is_alert", "message", "window_start",
]

HEALTH_COLUMNS = ["machine_id", "window_start", "window_end", "score", "status", "n_metrics"]

SAMPLE_COLUMNS = ["metric", "labels", "value", "ts_ms"]

SERIES_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])
