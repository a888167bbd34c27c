"""Temperature alerts and poor health windows of a machine, merged into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def machine_incidents(episodes: DataFrame, scores: DataFrame, bad_below: float = 60.0) -> DataFrame:
    """Stretches of time in which a machine was in trouble without a break.

    Trouble is an alert episode, endless while its alert is open, or a health
    window with a score under ``bad_below``; times that touch are one stretch.
    A machine's times of trouble are ordered in one task: at most one per
    health window and alert, however many readings it sends.
    """
    endless = F.timestamp_seconds(F.lit(253_402_214_400))
    alerts = episodes.select(
        "machine_id", F.col("opened_at").alias("_from"), F.coalesce("closed_at", endless).alias("_to"),
        F.lit(None).cast("double").alias("_score"))
    windows = scores.where(F.col("score") < bad_below).select("machine_id", "window_start", "window_end", "score")
    by_start = Window.partitionBy("machine_id").orderBy("_from")
    reached = F.max("_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = alerts.union(windows).withColumn(
        "_starts", F.when(reached.isNull() | (F.col("_from") > reached), F.col("_from")))
    # Without a row frame, rows of equal start see each other, so all of them find the start.
    return starts.withColumn("started_at", F.max("_starts").over(by_start)).groupBy("machine_id", "started_at").agg(
        F.nullif(F.max("_to"), endless).alias("ended_at"),
        F.count_if(F.col("_score").isNull()).alias("n_alerts"), F.count("_score").alias("n_bad_windows"),
        F.min("_score").alias("min_score"))
