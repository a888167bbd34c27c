"""The health history, a table partitioned by date, and the status of machines that follows from it.

Scores are merged, never appended: a score takes the place of the stored one of
its machine and window, and only dates that change are written again.  So a
batch may come twice, under any name, or long after its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.timecols import utc_date
from plantwatch.session import list_names
from plantwatch.sources.stores import kept, newest_version, next_version

_KEY = ["machine_id", "window_start"]
_VALUES = ["score", "status", "n_metrics"]
HISTORY_SCHEMA = ("machine_id string, window_start timestamp, window_end timestamp, score double, status string, "
                  "n_metrics long, date date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    if not list_names(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def merge_scores(scores: DataFrame, path: str) -> DataFrame:
    """Put health scores into the history and return the rows that this changed.

    ``scores`` has one row per machine and window.  Returned rows have the values
    before (``old_score``, ``old_status``, ``old_n_metrics``; null for a new
    window) and after.  Merging the same scores again changes nothing.
    """
    spark = scores.sparkSession
    fresh = kept(scores.select(*_KEY, "window_end", *_VALUES, utc_date(F.col("window_start")).alias("date")), "scores")
    on_dates = lambda df, dates: df.where(F.col("date").isin(dates)) if dates else df.limit(0)
    dates = [r.date for r in fresh.select("date").distinct().collect()]  # as many as the days of the batch
    stored = on_dates(read_history(spark, path), dates)
    old = stored.select(*_KEY, "date", *(F.col(c).alias(f"old_{c}") for c in _VALUES), F.lit(True).alias("known"))
    same = F.col("known").isNotNull()
    for column in _VALUES:
        same &= F.col(column).eqNullSafe(F.col(f"old_{column}"))
    changes = kept(fresh.join(old, [*_KEY, "date"], "left").where(~same).drop("known"), "changed-scores")

    touched = [r.date for r in changes.select("date").distinct().collect()]
    if touched:
        columns = [*_KEY, "window_end", *_VALUES, "date"]
        unchanged = on_dates(stored, touched).join(changes.select(*_KEY, "date"), [*_KEY, "date"], "left_anti")
        # Kept aside first, as the dates to be replaced are read here.
        new = kept(unchanged.select(*columns).union(changes.select(*columns)), "history-dates")
        new.hint("rebalance", F.col("date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return changes.select(*_KEY, *(f"old_{c}" for c in _VALUES), *_VALUES)


def merge_status(scores: DataFrame, history: str, root: str) -> DataFrame:
    """Merge health scores into the history and into the table of each machine's current status.

    A machine's row has its latest window with ``score``, ``status`` and
    ``n_metrics``, its first window, and the number of its windows.  These are
    counted by date in the history, for the dates of the batch alone, so neither
    the order of batches nor their repetition matters.
    """
    spark = scores.sparkSession
    merge_scores(scores, history)
    dates = [r[0] for r in scores.select(utc_date(F.col("window_start"))).distinct().collect()]
    machines = scores.select("machine_id").distinct()
    latest = F.struct("window_start", *_VALUES)
    days = read_history(spark, history).where(F.col("date").isin(dates)).join(machines, "machine_id", "left_semi") \
        .groupBy("machine_id", "date").agg(F.max_by(latest, "window_start").alias("latest"),
                                           F.min("window_start").alias("first"), F.count("*").alias("n"))
    fresh = days.groupBy("machine_id").agg(
        F.max("latest").alias("latest"), F.min("first").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("date", "n"))).alias("days"))
    stored = newest_version(spark, root)
    if stored:
        old = spark.read.parquet(stored).select(
            "machine_id", latest.alias("old_latest"), F.col("first_window_start").alias("old_first"),
            F.col("windows_by_date").alias("old_days"))
        none = F.create_map().cast("map<date,bigint>")
        newer = F.coalesce(F.col("latest.window_start") >= F.col("old_latest.window_start"), F.col("latest").isNotNull())
        others = F.map_filter(F.coalesce("old_days", none),
                              lambda day, _: ~F.coalesce(F.map_contains_key("days", day), F.lit(False)))
        fresh = fresh.join(old, "machine_id", "full").select(
            "machine_id", F.when(newer, F.col("latest")).otherwise(F.col("old_latest")).alias("latest"),
            F.least("first", "old_first").alias("first"), F.map_concat(others, F.coalesce("days", none)).alias("days"))
    fresh.select(
        "machine_id", "latest.*", F.col("first").alias("first_window_start"),
        F.aggregate(F.map_values("days"), F.lit(0).cast("long"), lambda total, n: total + n).alias("n_windows"),
        F.col("days").alias("windows_by_date")).write.parquet(next_version(spark, root))
    return spark.read.parquet(newest_version(spark, root)).drop("windows_by_date")
