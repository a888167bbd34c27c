"""Labelled metric samples and the dashboard queries over them.

A series is a metric name with its full label set.  Dashboards align each
series to a step grid, taking the latest sample within a lookback, and then
average a machine's series per metric type.  Alignment needs each sample's
successor in its series; that comes from a window per (series, time cell)
plus a small per-cell summary, so a long or dense series never lands in one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.timecols import local_to_epoch_ms


def labels_text(labels: Column, metric: Column | None = None) -> Column:
    """'name=value' pairs sorted by name, joined by commas.

    With ``metric``, a ``__name__`` pair holding it joins the labels first.
    """
    entries = F.map_entries(labels)
    if metric is not None:
        entries = F.concat(
            F.array(F.struct(F.lit("__name__").alias("key"), metric.alias("value"))), entries)
    pairs = F.transform(F.array_sort(entries), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.array_join(pairs, ",")


def metric_samples(averages: DataFrame, metric_name: str = "sensor_stats",
                   utc_offset: str = "+03:00") -> DataFrame:
    """One sample per window average; its time is the latest payload time
    read at the device's fixed UTC offset, in epoch milliseconds."""
    return averages.select(
        F.lit(metric_name).alias("metric"),
        F.create_map(
            F.lit("machineId"), F.col("machine_id"),
            F.lit("sensorId"), F.col("sensor_id"),
            F.lit("metricType"), F.col("sensor_type"),
        ).alias("labels"),
        F.col("avg_value").alias("value"),
        local_to_epoch_ms(F.col("last_ts"), utc_offset).alias("ts_ms"),
    )


def _nan_wins_max(value: Column) -> Column:
    """Aggregate: NaN if any value is NaN, else the largest."""
    return F.when(F.max(F.isnan(value).cast("int")) == 1, F.lit(float("nan"))).otherwise(
        F.max(value))


def with_series_key(samples: DataFrame, include_name: bool) -> DataFrame:
    metric = F.col("metric") if include_name else None
    return samples.withColumn("series_key", labels_text(F.col("labels"), metric))


def sample_dedup(samples: DataFrame) -> DataFrame:
    """At most one sample per series and timestamp: NaN wins, else the largest."""
    keyed = with_series_key(samples, include_name=True)
    return keyed.groupBy("series_key", "ts_ms").agg(
        F.first("metric").alias("metric"),
        F.first("labels").alias("labels"),
        _nan_wins_max(F.col("value")).alias("value"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("series_key", "metric", "labels", "ts_ms", "value", "n_copies")


def next_time_in_series(df: DataFrame, key: str, ts_col: str, cell_ms: int) -> DataFrame:
    """Add ``next_<ts_col>``: the next greater time of the same key, or null.

    ``df`` must hold distinct (key, time) rows.  A window per (key, cell)
    finds successors inside a cell; the first time of the next non-empty cell
    serves the last row of each cell.
    """
    cells = df.withColumn("_cell", F.floor(F.col(ts_col) / F.lit(cell_ms)))
    in_cell = Window.partitionBy(key, "_cell").orderBy(ts_col)
    out = cells.withColumn("_lead", F.lead(ts_col).over(in_cell))
    firsts = cells.groupBy(key, "_cell").agg(F.min(ts_col).alias("_first"))
    by_cell = Window.partitionBy(key).orderBy("_cell")
    carry = firsts.select(key, "_cell", F.lead("_first").over(by_cell).alias("_next_cell_first"))
    out = out.join(carry, [key, "_cell"], "left")
    return out.withColumn(f"next_{ts_col}", F.coalesce("_lead", "_next_cell_first")) \
        .drop("_cell", "_lead", "_next_cell_first")


def aligned_series(samples: DataFrame, metric_name: str = "sensor_stats",
                   step_ms: int = 60_000, lookback_ms: int = 300_000) -> DataFrame:
    """Each series at each epoch-aligned step t: its latest sample in
    (t - lookback, t].  Equal latest times resolve NaN first, else largest.

    A sample at ts serves the steps in [ts, min(next_ts, ts + lookback)).
    """
    keyed = with_series_key(samples.where(F.col("metric") == metric_name), include_name=False)
    points = keyed.groupBy("series_key", "ts_ms").agg(
        F.first(F.col("labels")["machineId"]).alias("machine_id"),
        F.first(F.col("labels")["metricType"]).alias("metric_type"),
        _nan_wins_max(F.col("value")).alias("value"),
    )
    nxt = next_time_in_series(points, "series_key", "ts_ms", max(lookback_ms, step_ms) * 16)
    end = F.least(F.coalesce(F.col("next_ts_ms"), F.col("ts_ms") + lookback_ms),
                  F.col("ts_ms") + lookback_ms)
    first_step = F.ceil(F.col("ts_ms") / F.lit(step_ms)) * F.lit(step_ms)
    last_step = F.floor((end - 1) / F.lit(step_ms)) * F.lit(step_ms)
    spans = nxt.select("series_key", "machine_id", "metric_type", "value",
                       first_step.cast("long").alias("_a"), last_step.cast("long").alias("_b"))
    return spans.where(F.col("_a") <= F.col("_b")).select(
        "series_key", "machine_id", "metric_type",
        F.explode(F.sequence("_a", "_b", F.lit(step_ms).cast("long"))).alias("t_ms"),
        "value",
    ).select("series_key", "machine_id", "metric_type", "t_ms", "value")


def machine_trends(aligned: DataFrame) -> DataFrame:
    """Mean of a machine's aligned series per metric type and step (NaN wins)."""
    return aligned.groupBy("metric_type", "machine_id", "t_ms").agg(
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("n_series"),
    )


def recent_machine_trends(samples: DataFrame, metric_name: str = "sensor_stats", range_ms: int = 30 * 60_000,
                          step_ms: int = 60_000, lookback_ms: int = 300_000) -> DataFrame:
    """Trend rows of the last ``range_ms`` before the latest stored sample.

    Only samples that these steps can see are aligned.
    """
    end = samples.where(F.col("metric") == metric_name).select(
        (F.floor(F.max("ts_ms") / F.lit(step_ms)) * F.lit(step_ms)).cast("long")).scalar()
    seen = samples.where(F.col("ts_ms") > end - F.lit(range_ms + lookback_ms))
    trends = machine_trends(aligned_series(seen, metric_name, step_ms, lookback_ms))
    return trends.where((F.col("t_ms") >= end - F.lit(range_ms)) & (F.col("t_ms") <= end))


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Series, samples and NaN counts and time range per metric name.

    Series are counted as distinct label sets, pre-aggregated per
    (metric, label text) so the distinct count is a second small aggregate.
    """
    per_series = with_series_key(samples, include_name=False).groupBy("metric", "series_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return per_series.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("n").alias("n_samples"),
        F.sum("n_nan").alias("n_nan"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
    )


def approx_label_cardinality(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per (metric, label name), with HyperLogLog++
    sketches merged across tasks."""
    return samples.select("metric", F.explode("labels").alias("label_name", "label_value")) \
        .groupBy("metric", "label_name").agg(
            F.approx_count_distinct("label_value", rsd).cast("double").alias("est_distinct"))


def downsampled_series(samples: DataFrame) -> DataFrame:
    """Per series and epoch minute: counts, range and mean of non-NaN values,
    and the value at the latest time (NaN winning ties, else the largest)."""
    keyed = with_series_key(samples, include_name=True)
    minute = (F.floor(F.col("ts_ms") / F.lit(60_000)) * F.lit(60_000)).cast("long")
    finite = F.when(~F.isnan("value"), F.col("value"))
    # Ordering key for the last value: time first, then NaN above numbers, then value.
    last_key = F.struct(F.col("ts_ms"), F.isnan("value").cast("int"), F.col("value"))
    return keyed.groupBy("series_key", minute.alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("avg_value"),
        F.max(last_key)["value"].alias("last_value"),
    )


def series_gaps(samples: DataFrame, metric_name: str = "sensor_stats",
                gap_ms: int = 300_000) -> DataFrame:
    """Consecutive sample times of a series more than ``gap_ms`` apart.

    Two times in one cell of width ``gap_ms`` are never that far apart, so
    only the last time of a non-empty cell and the first of the next one can
    bound a gap.  The work is one aggregate per (series, cell) and a window
    over the cell summaries.
    """
    keyed = with_series_key(samples.where(F.col("metric") == metric_name), include_name=False)
    cells = keyed.groupBy("series_key", F.floor(F.col("ts_ms") / F.lit(gap_ms)).alias("_cell")).agg(
        F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"))
    w = Window.partitionBy("series_key").orderBy("_cell")
    pairs = cells.select("series_key", F.col("_last").alias("gap_start_ms"),
                         F.lead("_first").over(w).alias("gap_end_ms"))
    return pairs.where((F.col("gap_end_ms") - F.col("gap_start_ms")) > gap_ms).select(
        "series_key", "gap_start_ms", "gap_end_ms",
        ((F.col("gap_end_ms") - F.col("gap_start_ms")) / 1000.0).alias("gap_s"))


def stale_series(samples: DataFrame, metric_name: str = "sensor_stats",
                 stale_ms: int = 300_000) -> DataFrame:
    """Series whose last sample is more than ``stale_ms`` before the export's end."""
    keyed = with_series_key(samples.where(F.col("metric") == metric_name), include_name=False)
    end = keyed.select(F.max("ts_ms")).scalar()
    last = keyed.groupBy("series_key").agg(
        F.first(F.col("labels")["machineId"]).alias("machine_id"),
        F.first(F.col("labels")["metricType"]).alias("metric_type"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    return last.where(F.col("last_ts_ms") < end - F.lit(stale_ms)).select(
        "series_key", "machine_id", "metric_type", "last_ts_ms",
        ((end - F.col("last_ts_ms")) / 1000.0).alias("staleness_s"))


def remote_write_batches(samples: DataFrame) -> DataFrame:
    """Per series: sorted (name, value) labels with __name__, and all its
    (ts_ms, value) samples in time order, ready for a remote-write request.

    A series' samples are gathered into one row; one series holds one sample
    per average window, so the list grows with time covered, not with the
    fleet.  Delivery of an unbounded history goes through
    ``sources.remote_write`` in time-ordered chunks instead.
    """
    keyed = with_series_key(samples, include_name=True)
    label_pairs = F.array_sort(F.concat(
        F.array(F.struct(F.lit("__name__").alias("name"), F.col("metric").alias("value"))),
        F.transform(F.map_entries("labels"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))),
    ))
    grouped = keyed.groupBy("series_key").agg(
        F.first(label_pairs).alias("labels"),
        F.array_sort(F.collect_list(F.struct("ts_ms", "value"))).alias("samples"),
    )
    return grouped.select("series_key", "labels", "samples", F.size("samples").cast("long").alias("n_samples"))
