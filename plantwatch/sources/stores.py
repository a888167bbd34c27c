"""Partitioned tables that readers use in part: metric samples by hour and
health history by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.timecols import utc_date
from plantwatch.operators import series
from plantwatch.session import list_names, new_work_dir, path_exists

HOUR_MS = 3_600_000
SAMPLE_SCHEMA = ("series_key string, metric string, labels map<string,string>, ts_ms long, value double, "
                 "n_copies long, name string, hour_ms long")


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the shared work folder and read from there."""
    folder = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def load_samples(samples: DataFrame, path: str) -> None:
    """Store deduplicated samples by metric name and epoch-aligned hour.

    An hour found in the export replaces the stored one, so loading the same
    export again changes nothing.
    """
    hour = (F.floor(F.col("ts_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long")
    rows = samples.withColumn("name", F.col("metric")).withColumn("hour_ms", hour)
    rows.hint("rebalance", F.col("name"), F.col("hour_ms")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("name", "hour_ms").parquet(path)


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SAMPLE_SCHEMA).parquet(path)


def stored_hours(store: DataFrame) -> DataFrame:
    """Series, samples and time range of each metric and hour."""
    per_series = store.groupBy("metric", "hour_ms", "series_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("a"), F.max("ts_ms").alias("b"))
    return per_series.groupBy("metric", "hour_ms").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_samples"),
        F.min("a").alias("first_ts_ms"), F.max("b").alias("last_ts_ms"))


def recent_hours(store: DataFrame, metric_name: str = "sensor_stats", range_ms: int = 30 * 60_000,
                 step_ms: int = 60_000, lookback_ms: int = 300_000) -> DataFrame:
    """The stored hours that the steps of the last ``range_ms`` can see."""
    own = store.where(F.col("name") == metric_name)
    last_hour = own.agg(F.max("hour_ms")).first()[0]
    if last_hour is None:
        return own
    end = own.where(F.col("hour_ms") == last_hour).agg(F.max("ts_ms")).first()[0] // step_ms * step_ms
    return own.where(F.col("hour_ms") > end - range_ms - lookback_ms - HOUR_MS)


def recent_machine_trends(store: DataFrame, metric_name: str = "sensor_stats") -> DataFrame:
    """The dashboard's last half hour, read from its own hours only."""
    return series.recent_machine_trends(recent_hours(store, metric_name), metric_name)


# --- tables that are replaced as a whole: complete versions below one folder ---

def newest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root``; Spark marks one as complete last."""
    done = [n for n in list_names(spark, root) if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return f"{root}/{max(done)}" if done else None


def next_version(spark: SparkSession, root: str) -> str:
    return f"{root}/v{len(list_names(spark, root)) + 1:08d}"


def store_history(log: DataFrame, root: str) -> None:
    """Write history rows by the UTC date of their window; every task adds its own files."""
    log.withColumn("date", utc_date(F.col("window_start"))).write.partitionBy("date") \
        .parquet(next_version(log.sparkSession, root))


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the history with one file per date and return its rows with their file.

    The rows go to a new version, and readers keep the old one until the new
    one is complete: a run that stops midway loses and repeats nothing.
    """
    old = spark.read.parquet(newest_version(spark, root))
    old.repartition("date").write.partitionBy("date").parquet(next_version(spark, root))
    return spark.read.parquet(newest_version(spark, root)).select("*", F.col("_metadata.file_path").alias("file"))


def add_missing_scores(scores: DataFrame, root: str) -> DataFrame:
    """Add to the history the windows that it lacks, and return these.

    ``scores`` has one row per machine and window.  Rows of the history stay as
    they are, and only the dates of ``scores`` are read.  A run that stops
    midway is completed by the next one; after that, nothing is missing.
    """
    spark, path = scores.sparkSession, newest_version(scores.sparkSession, root)
    fresh = kept(scores.withColumn("date", utc_date(F.col("window_start"))), "scores")
    dates = [r.date for r in fresh.select("date").distinct().collect()]  # as many as the days of the batch
    known = spark.read.parquet(path).where(F.col("date").isin(dates)).select(
        F.lower("machine_id").alias("machine_id"), "window_start")
    missing = kept(fresh.join(known, ["machine_id", "window_start"], "left_anti"), "missing-scores")
    columns = ["machine_id", "window_start", "score", "status", "n_metrics"]
    missing.select(*columns, F.current_timestamp().alias("written_at"), "date") \
        .write.mode("append").partitionBy("date").parquet(path)
    return missing.select(*columns)
