"""Event-time window averages per (machine, sensor type).

Sensors of one type on one machine are pooled.  The representative sensor is
that of the earliest reading by a total order (event time, then topic
position), so the result does not depend on arrival order after a shuffle.
The aggregate is partial/final: each task combines its own rows before the
shuffle, so a sensor that floods the topic still sends one partial row per
window and task.

Spark aggregates by hashing only while a group's intermediate values have a
fixed width, and sorts all rows otherwise.  Stored readings are therefore
averaged per sensor first, with a number for the place of a reading in the
order; only these few rows are searched for the representative sensor, a text.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.stats import exact_mean, mean_of_parts, mean_parts
from plantwatch.functions.timecols import interval_micros
from plantwatch.schemas import AVERAGE_COLUMNS

DEFAULT_ORDER = ("event_time", "partition", "offset")
_WIDEST_PLACE = 1 << 32  # microseconds whose places in the order fit a decimal of 38 digits


def _place_in_window(width: str) -> Column:
    """A number that orders a window's readings by event time, then partition, then offset."""
    time = F.pmod(F.unix_micros("event_time"), F.lit(interval_micros(width)))
    high = time * F.lit(1 << 31) + F.col("partition")
    return (high.cast("decimal(19,0)") * F.lit(Decimal(1 << 63)) + F.col("offset")).cast("decimal(38,0)")


def _averages_by_hashing(readings: DataFrame, width: str) -> DataFrame:
    keys = ["machine_id", "sensor_type", "window"]
    sensors = readings.groupBy(*keys[:2], F.window("event_time", width).alias("window"), "sensor_id").agg(
        F.min(_place_in_window(width)).alias("_place"), F.count(F.lit(1)).alias("_rows"),
        F.max("reading_ts").alias("_last"), *mean_parts(F.col("value")))
    return sensors.groupBy(*keys).agg(
        F.min_by("sensor_id", "_place").alias("sensor_id"), mean_of_parts().alias("avg_value"),
        F.sum("_rows").alias("n_readings"), F.max("_last").alias("last_ts"))


def window_averages(
    readings: DataFrame,
    width: str = "10 seconds",
    time_col: str = "event_time",
    order_cols: Sequence[str] = DEFAULT_ORDER,
    keep_window: bool = False,
) -> DataFrame:
    """One row per non-empty (machine_id, sensor_type, epoch-aligned window).

    avg_value is NaN when any value is NaN; last_ts is the greatest payload
    time; sensor_id belongs to the earliest reading by ``order_cols``.
    With ``keep_window`` the ``window`` struct stays for chained windows.
    """
    plain = (time_col, tuple(order_cols)) == ("event_time", DEFAULT_ORDER)
    if plain and not readings.isStreaming and interval_micros(width) <= _WIDEST_PLACE:
        agg = _averages_by_hashing(readings, width)
    else:  # a stream keeps one state per window, not another per sensor
        agg = readings.groupBy("machine_id", "sensor_type", F.window(time_col, width).alias("window")).agg(
            F.min_by("sensor_id", F.struct(*order_cols)).alias("sensor_id"),
            exact_mean(F.col("value")).alias("avg_value"),
            F.count(F.lit(1)).alias("n_readings"),
            F.max("reading_ts").alias("last_ts"),
        )
    agg = agg.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))
    cols = list(AVERAGE_COLUMNS) + (["window"] if keep_window else [])
    return agg.select(*cols)


def sliding_averages(readings: DataFrame, width: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Averages over sliding windows: each reading counts in width/slide windows.

    ``width`` is a multiple of ``slide``.  Readings are summed once per pane, a
    stretch of ``slide``, and only these sums are dealt to the windows over them.
    """
    panes = readings.groupBy("machine_id", "sensor_type", F.window("event_time", slide)["start"].alias("pane")).agg(
        F.count(F.lit(1)).alias("n_pane"), *mean_parts(F.col("value")))
    return (
        panes.groupBy("machine_id", "sensor_type", F.window("pane", width, slide).alias("w"))
        .agg(mean_of_parts().alias("avg_value"), F.sum("n_pane").alias("n_readings"))
        .select("machine_id", "sensor_type",
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "avg_value", "n_readings")
    )


def pooled_sensor_groups(readings: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Window groups that pool readings of two or more distinct sensors.

    The distinct-sensor set per group is bounded by the sensors mounted on one
    machine, so collecting it stays small even when one sensor floods.
    """
    return (
        readings.groupBy("machine_id", "sensor_type", F.window("event_time", width).alias("w"))
        .agg(F.array_sort(F.collect_set("sensor_id")).alias("sensor_ids"),
             F.count(F.lit(1)).alias("n_readings"))
        .withColumn("n_sensors", F.size("sensor_ids").cast("long"))
        .where(F.col("n_sensors") >= 2)
        .select("machine_id", "sensor_type", F.col("w.start").alias("window_start"),
                "sensor_ids", "n_sensors", "n_readings")
    )
