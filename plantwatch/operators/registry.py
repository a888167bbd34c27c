"""The sensor registry, cleaned, and its disagreements with the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def registry_current(registry: DataFrame) -> DataFrame:
    """One current row per sensor: the latest registration (null counts as
    earliest; ties go to the greatest machine id), ids lower-cased and types
    upper-cased, with how many rows and machines the sensor ever had."""
    norm = registry.select(
        F.lower(_trim(F.col("sensor_id"))).alias("sensor_id"),
        F.lower(_trim(F.col("machine_id"))).alias("machine_id"),
        F.upper(_trim(F.col("sensor_type"))).alias("sensor_type"),
        "registered_at",
    )
    current = F.max(F.struct("registered_at", "machine_id", "sensor_type"))
    return norm.groupBy("sensor_id").agg(
        current.alias("_c"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("machine_id").alias("n_machines"),
    ).select("sensor_id", F.col("_c.machine_id").alias("machine_id"),
             F.col("_c.sensor_type").alias("sensor_type"), F.col("_c.registered_at").alias("registered_at"),
             "n_rows", "n_machines")


def unregistered_sensors(readings: DataFrame, current: DataFrame) -> DataFrame:
    """Sensors with valid readings but no registry row.

    Readings are aggregated per sensor first, so only one row per sensor
    meets the registry in the anti-join.
    """
    per = readings.groupBy("sensor_id").agg(
        F.array_sort(F.collect_set("machine_id")).alias("machine_ids"),
        F.array_sort(F.collect_set("sensor_type")).alias("sensor_types"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per.join(current.select("sensor_id"), "sensor_id", "left_anti")


def sensor_machine_mismatch(readings: DataFrame, current: DataFrame) -> DataFrame:
    """(sensor, machine, type) combinations of readings that disagree with the
    sensor's current registry row."""
    per = readings.groupBy("sensor_id", "machine_id", "sensor_type").agg(F.count(F.lit(1)).alias("n_readings"))
    reg = current.select("sensor_id", F.col("machine_id").alias("registered_machine_id"),
                         F.col("sensor_type").alias("registered_type"))
    j = per.join(reg, "sensor_id")
    return j.where((F.col("machine_id") != F.col("registered_machine_id"))
                   | (F.col("sensor_type") != F.col("registered_type"))).select(
        "sensor_id", "machine_id", "sensor_type", "registered_machine_id", "registered_type", "n_readings")


def silent_sensors(readings: DataFrame, current: DataFrame) -> DataFrame:
    """Registered sensors without a single valid reading."""
    seen = readings.select("sensor_id").distinct()
    return current.join(seen, "sensor_id", "left_anti").select(
        "sensor_id", "machine_id", "sensor_type", "registered_at")
