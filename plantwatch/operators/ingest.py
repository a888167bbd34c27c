"""Raw topic records to typed readings, and the records that are not readings.

Both sides come from one classification (``classify_records``), so readings
plus rejects always equal the input records.  Record time (the topic record's
timestamp) is the event time; the payload time is carried as ``reading_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.validation import classify_records
from plantwatch.functions.timecols import floor_time, interval_micros
from plantwatch.operators.sequence import lag_by_position, max_before_position
from plantwatch.schemas import READING_COLUMNS, REJECT_COLUMNS
from plantwatch.sources.tables import spread


def classified(records: DataFrame, missing_value: float | None = 0.0) -> DataFrame:
    """Every record with its parsed fields, ``reason`` null for valid ones."""
    return classify_records(spread(records), missing_value).withColumnRenamed("timestamp", "event_time")


def ingest_readings(records: DataFrame, missing_value: float | None = 0.0) -> DataFrame:
    """Valid readings: partition, offset, ids, type, value, reading_ts, event_time.

    Repeated records stay separate rows; nothing is deduplicated here.
    """
    return (
        classified(records, missing_value)
        .where(F.col("reason").isNull())
        .select(*READING_COLUMNS)
    )


def rejected_readings(records: DataFrame, missing_value: float | None = 0.0) -> DataFrame:
    """Records that are not valid readings, with their text and the reason."""
    return (
        classified(records, missing_value)
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Rejected records per (partition, reason), with their share of the partition.

    One pass: the aggregate counts every record of a partition and the
    rejects per reason together, then pivots reasons into rows.
    """
    cls = classified(records)
    per_reason = cls.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("n_records"))
    totals = per_reason.groupBy("partition").agg(F.sum("n_records").alias("n_all"))
    return (
        per_reason.where(F.col("reason").isNotNull())
        .join(totals, "partition")
        .select(
            "partition", "reason", "n_records",
            (F.col("n_records") / F.col("n_all")).alias("share"),
        )
    )


def partition_quality(records: DataFrame) -> DataFrame:
    """Per topic partition: counts, validity, offset range, record-time range,
    and records whose timestamp is below that of the previous offset."""
    cls = classified(records)
    with_prev = lag_by_position(cls, ["partition"], "offset", ["event_time"]) \
        .withColumnRenamed("prev_event_time", "_prev_ts")
    return with_prev.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(F.col("payload").isNull()).alias("n_null_value"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.count_if(F.col("event_time") < F.col("_prev_ts")).alias("n_out_of_order"),
    )


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One reading per group of producer-retry copies: the earliest delivered.

    Copies agree on every parsed field and the record time (NaN equals NaN in
    grouping).  The aggregate keeps a running minimum of (partition, offset),
    so even a huge group of copies is combined before the shuffle.
    """
    keys = ["sensor_id", "machine_id", "sensor_type", "value", "reading_ts", "event_time"]
    first = readings.groupBy(*keys).agg(F.min(F.struct("partition", "offset")).alias("_first"))
    return first.select(
        F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), *keys
    ).select(*READING_COLUMNS)


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def key_payload_mismatch(records: DataFrame) -> DataFrame:
    """Valid readings whose record key is missing or names another sensor/type."""
    valid = classified(records).where(F.col("reason").isNull())
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    expected = F.concat(F.col("sensor_id"), F.lit("-"), F.col("sensor_type"))
    return valid.select("partition", "offset", key_text.alias("key_text"), expected.alias("expected_key")) \
        .where(F.col("key_text").isNull()
               | (F.lower(_trim_ws(F.col("key_text"))) != F.lower(F.col("expected_key"))))


def with_lateness(seen: DataFrame, width: str = "10 seconds", delay: str = "5 seconds") -> DataFrame:
    """Judge readings by ``seen_max``, the greatest record time that their partition had delivered before.

    Adds ``window_start``, ``late`` (whether the window had closed) and ``lateness_ms``.
    """
    close_after = interval_micros(width) + interval_micros(delay)
    start, before = F.unix_micros("window_start"), F.unix_micros("seen_max")
    return seen.withColumn("window_start", floor_time(F.col("event_time"), width)).withColumns({
        "late": F.coalesce(before >= start + F.lit(close_after), F.lit(False)),
        "lateness_ms": F.floor((before - F.unix_micros("event_time")) / 1000).cast("long")})


def late_reading_audit(records: DataFrame, width: str = "10 seconds", delay: str = "5 seconds") -> DataFrame:
    """Valid readings whose window had closed when they arrived, judging each
    partition by the greatest record time it had delivered before."""
    seen = max_before_position(classified(records), ["partition"], "offset", "event_time", "seen_max")
    return with_lateness(seen.where(F.col("reason").isNull()), width, delay).where("late").select(
        "partition", "offset", "sensor_id", "machine_id", "sensor_type", "event_time", "window_start",
        "seen_max", "lateness_ms")
