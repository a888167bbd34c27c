"""One summary row per machine over a whole input.

Everything comes from a single windowed aggregate of the readings (which
also keeps each group's distinct sensors, a set bounded by the sensors on one
machine).  It is checkpointed, so the readings are parsed and shuffled once;
alerts, health scores and sensor counts are derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.config import AlertRules, HealthRules
from plantwatch.functions.stats import exact_mean
from plantwatch.operators import alerts as alert_ops
from plantwatch.operators import health as health_ops
from plantwatch.operators.averages import DEFAULT_ORDER


def machine_report(readings: DataFrame, width: str = "10 seconds", rules: AlertRules = AlertRules(),
                   health: HealthRules = HealthRules()) -> DataFrame:
    order = F.struct(*[F.col(c) for c in DEFAULT_ORDER])
    groups = readings.groupBy("machine_id", "sensor_type", F.window("event_time", width).alias("w")).agg(
        F.min_by("sensor_id", order).alias("sensor_id"),
        exact_mean(F.col("value")).alias("avg_value"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("reading_ts").alias("last_ts"),
        F.collect_set("sensor_id").alias("_sensors"),
    ).select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")) \
        .drop("w").checkpoint()

    per_machine = groups.groupBy("machine_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.count(F.lit(1)).alias("n_averages"),
        F.count_if(F.size("_sensors") >= 2).alias("n_pooled"),
    )
    sensors = groups.select("machine_id", F.explode("_sensors").alias("_sensor")).distinct() \
        .groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_sensors"))
    al = alert_ops.threshold_alerts(groups, rules)
    alert_stats = al.groupBy("machine_id").agg(
        F.count_if("is_alert").alias("n_alert_opens"),
        F.max_by("is_alert", "window_start").alias("alert_open_at_end"),
    )
    scores = health_ops.health_scores(groups, health)
    score_stats = scores.groupBy("machine_id").agg(
        F.min("score").alias("min_score"),
        F.avg("score").alias("avg_score"),
        F.min_by("status", F.struct("score", "window_start")).alias("worst_status"),
    )
    return per_machine.join(sensors, "machine_id").join(alert_stats, "machine_id", "left").join(score_stats, "machine_id", "left").select(
        "machine_id", F.col("n_readings").cast("long"), "n_sensors", "n_averages", "n_pooled",
        F.coalesce("n_alert_opens", F.lit(0)).cast("long").alias("n_alert_opens"),
        F.coalesce("alert_open_at_end", F.lit(False)).alias("alert_open_at_end"),
        "min_score", "avg_score", "worst_status",
    )
