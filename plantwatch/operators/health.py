"""Machine health per health window, from the window averages.

Each average is charged its penalty once and belongs to the health window
holding its window_start (never its payload time).  The score is
``base - sum(penalties)``, clamped below.  A score is a plain sum, so the
aggregate is partial/final and holds no rows per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.config import HealthRules
from plantwatch.functions import rules
from plantwatch.functions.stats import exact_mean
from plantwatch.functions.timecols import add_micros, floor_time, interval_micros, utc_date
from plantwatch.operators.averages import window_averages
from plantwatch.schemas import HEALTH_COLUMNS


def health_penalties(averages: DataFrame, health: HealthRules = HealthRules()) -> DataFrame:
    """Each average with its penalty and the start of its health window."""
    return averages.select(
        "machine_id", "sensor_type", "window_start", "avg_value",
        rules.penalty(F.col("sensor_type"), F.col("avg_value"), health.penalty_rules).alias("penalty"),
        floor_time(F.col("window_start"), health.window).alias("health_window_start"),
    )


def scores_from_penalties(penalties: DataFrame, health: HealthRules = HealthRules()) -> DataFrame:
    width = interval_micros(health.window)
    agg = penalties.groupBy("machine_id", F.col("health_window_start").alias("window_start")).agg(
        F.sum("penalty").alias("_charged"),
        F.count(F.lit(1)).alias("n_metrics"),
    )
    score = F.greatest(F.lit(float(health.floor_score)), F.lit(float(health.base_score)) - F.col("_charged"))
    return agg.select(
        "machine_id",
        "window_start",
        add_micros(F.col("window_start"), width).alias("window_end"),
        score.alias("score"),
        rules.status(score, health.status_bands, health.lowest_status).alias("status"),
        "n_metrics",
    )


def health_scores(averages: DataFrame, health: HealthRules = HealthRules()) -> DataFrame:
    """One row per machine and health window holding at least one average."""
    return scores_from_penalties(health_penalties(averages, health), health).select(*HEALTH_COLUMNS)


def scores_from_samples(samples: DataFrame, metric_name: str = "sensor_stats",
                        health: HealthRules = HealthRules()) -> DataFrame:
    """Health scores from the window averages that the metrics store keeps.

    ``samples`` has one row per series and time.  A sample counts in the health
    window holding its own time, as the store keeps no window times; one
    without a machine or type label counts nowhere.
    """
    machine, kind = F.col("labels")["machineId"], F.col("labels")["metricType"]
    averages = samples.where((F.col("metric") == metric_name) & machine.isNotNull() & kind.isNotNull()).select(
        F.lower(machine).alias("machine_id"), kind.alias("sensor_type"),
        F.timestamp_millis("ts_ms").alias("window_start"), F.col("value").alias("avg_value"))
    return health_scores(averages, health)


def health_of_windows_with(some: DataFrame, readings: DataFrame, average_window: str = "10 seconds",
                           health: HealthRules = HealthRules()) -> DataFrame:
    """Health scores, over all ``readings``, of only those windows that hold a reading of ``some``."""
    window = floor_time(F.col("event_time"), health.window).alias("_window")
    wanted = some.select("machine_id", window).distinct()
    found = readings.withColumn("_window", window).join(wanted, ["machine_id", "_window"], "left_semi")
    return health_scores(window_averages(found, average_window), health)


def fleet_health_distribution(scores: DataFrame) -> DataFrame:
    """Machines per status in each health window, with the mean score."""
    def n(status: str):
        return F.count_if(F.col("status") == status).alias(f"n_{status.lower()}")
    return scores.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_machines"),
        n("EXCELLENT"), n("GOOD"), n("FAIR"), n("POOR"), n("CRITICAL"),
        F.avg("score").alias("avg_score"),
    ).select("window_start", "n_machines", "n_excellent", "n_good", "n_fair", "n_poor",
             "n_critical", "avg_score")


def worst_machines(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k machines with the lowest mean score (a top-k report).

    Per-machine means are aggregated first; only one row per machine reaches
    the final ordering, and Spark keeps a bounded top-k per task.
    """
    per_machine = scores.groupBy("machine_id").agg(
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    top = per_machine.orderBy(F.col("avg_score").asc(), F.col("machine_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("avg_score").asc(), F.col("machine_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "machine_id", "avg_score", "min_score", "n_windows")


def machine_health_rank(scores: DataFrame) -> DataFrame:
    """Rank within each health window, worst first; ties share a rank.

    Machines are counted per window and score, so only the distinct scores of
    a window are ordered, however large the fleet is.
    """
    window = Window.partitionBy("window_start")
    below = window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranks = scores.groupBy("window_start", "score").agg(F.count(F.lit(1)).alias("_n")).select(
        "window_start", "score",
        (F.coalesce(F.sum("_n").over(below), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("_n").over(window).alias("n_in_window"),
    )
    return scores.join(ranks, ["window_start", "score"]).select(
        "machine_id", "window_start", "score", "rank", "n_in_window")


def health_daily_report(log: DataFrame, bad_below: float = 60.0) -> DataFrame:
    """Each machine's scores per UTC day, beside its previous day with any.

    Of the versions of a window the last written counts (ties: the lowest
    score); NaN scores are ignored.
    """
    newest = F.min(F.struct((-F.unix_micros("written_at")).alias("age"), "score"))["score"]
    windows = log.where(~F.isnan("score")).groupBy("machine_id", "window_start").agg(newest.alias("score"))
    days = windows.groupBy("machine_id", utc_date(F.col("window_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        exact_mean(F.col("score")).alias("avg_score"),
        F.min("score").alias("min_score"),
        F.count_if(F.col("score") < bad_below).alias("n_bad"),
    )
    by_day = Window.partitionBy("machine_id").orderBy("date")
    return days.withColumn("prev_avg_score", F.lag("avg_score").over(by_day))


def health_status_transitions(scores: DataFrame) -> DataFrame:
    """Each change of a machine's status between consecutive health windows."""
    w = Window.partitionBy("machine_id").orderBy("window_start")
    prev = scores.select(
        "machine_id", "window_start", "status", "score",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.lag("status").over(w).alias("prev_status"),
    )
    return prev.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))) \
        .select("machine_id", "window_start", "prev_window_start", "prev_status", "status", "score")
