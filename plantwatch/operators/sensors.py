"""Per-sensor and per-machine analyses of valid readings.

Sequence questions (sessions, silences, stuck values) are answered on time
cells: a cell narrower than the gap of interest can hold no gap, so only
cell summaries need ordering.  That keeps a flooding sensor's rows in
aggregates that combine before the shuffle, and windows run over cell
summaries whose number grows with time covered, not with row count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.config import SENSOR_TYPES
from plantwatch.functions.timecols import floor_time, interval_micros, local_micros, offset_seconds
from plantwatch.session import new_work_dir
from plantwatch.sources.stores import kept

MICROS = 1_000_000
_BASELINE = ["n_kept", "mean", "spread", "low", "high"]


def _finite(c: str = "value") -> Column:
    return F.when(~F.isnan(c), F.col(c))


def minute_rollups(readings: DataFrame) -> DataFrame:
    """Per sensor, type and epoch minute: counts and range/mean of non-NaN values."""
    return readings.groupBy(
        "sensor_id", "sensor_type", floor_time(F.col("event_time"), "1 minute").alias("minute")
    ).agg(
        F.min("machine_id").alias("machine_id"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.min(_finite()).alias("min_value"),
        F.max(_finite()).alias("max_value"),
        F.avg(_finite()).alias("avg_value"),
    )


def _cells(readings: DataFrame, key: str, width_us: int) -> DataFrame:
    us = F.unix_micros("event_time")
    return readings.groupBy(key, F.floor(us / F.lit(width_us)).alias("_cell")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.count(F.lit(1)).alias("_n"))


def sensor_sessions(readings: DataFrame, gap: str = "30 seconds") -> DataFrame:
    """Activity sessions per sensor, split by silences of at least ``gap``."""
    gap_us = interval_micros(gap)
    cells = _cells(readings, "sensor_id", gap_us)
    w = Window.partitionBy("sensor_id").orderBy("_cell")
    prev_last = F.lag("_last").over(w)
    starts = cells.withColumn(
        "_new", F.when(prev_last.isNull() | ((F.col("_first") - prev_last) >= gap_us), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s = numbered.groupBy("sensor_id", "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("_n").alias("n_readings"))
    return s.select(
        "sensor_id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap_us)).alias("session_end"),
        F.col("n_readings").cast("long"),
    )


def reporting_gaps(readings: DataFrame, gap: str = "60 seconds") -> DataFrame:
    """Silences longer than ``gap`` between a sensor's consecutive readings."""
    gap_us = interval_micros(gap)
    cells = _cells(readings, "sensor_id", gap_us)
    w = Window.partitionBy("sensor_id").orderBy("_cell")
    pairs = cells.select("sensor_id", F.col("_last").alias("_a"), F.lead("_first").over(w).alias("_b"))
    return pairs.where((F.col("_b") - F.col("_a")) > gap_us).select(
        "sensor_id", F.timestamp_micros("_a").alias("gap_start"), F.timestamp_micros("_b").alias("gap_end"),
        ((F.col("_b") - F.col("_a")) / MICROS).alias("gap_s"))


def type_value_profile(readings: DataFrame) -> DataFrame:
    """Counts, range, mean and sample spread of values per sensor type.

    One pass: Spark combines the readings per (type, sensor) before the
    shuffle, so the distinct count needs no second read.
    """
    return readings.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min(_finite()).alias("min_value"), F.max(_finite()).alias("max_value"),
        F.avg(_finite()).alias("avg_value"), F.stddev_samp(_finite()).alias("stddev_value"))


def value_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 per (machine, type), from mergeable
    quantile sketches (rank error about n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return readings.where(~F.isnan("value")).groupBy("machine_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    ).select("machine_id", "sensor_type", "n_values",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_active_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors and machines per minute (HyperLogLog++)."""
    return readings.groupBy(floor_time(F.col("event_time"), "1 minute").alias("minute")).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("est_sensors"),
        F.approx_count_distinct("machine_id", rsd).cast("double").alias("est_machines"),
    )


def spike_readings(readings: DataFrame, z_limit: float = 4.0, min_values: int = 10) -> DataFrame:
    """Readings more than ``z_limit`` sample deviations from their sensor's mean.

    The values are needed twice, so they are stored once (in
    ``spark.checkpoint.dir``) and not parsed again.
    """
    values = readings.where(~F.isnan("value")).select(
        "partition", "offset", "sensor_id", "event_time", "value").checkpoint()
    stats = values.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("sensor_mean"),
        F.stddev_samp("value").alias("sensor_stddev"))
    stats = stats.where((F.col("_n") >= min_values) & (F.col("sensor_stddev") > 0)).drop("_n")
    distance = F.col("value") - F.col("sensor_mean")
    return values.join(stats, "sensor_id").where(F.abs(distance) > F.lit(z_limit) * F.col("sensor_stddev")).select(
        "partition", "offset", "sensor_id", "event_time", "value", "sensor_mean", "sensor_stddev",
        (distance / F.col("sensor_stddev")).alias("z"))


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Least-squares slope of value against event time (per minute) per sensor.

    covar_samp / var_samp are merged with numerically stable updates, so the
    aggregate is partial/final and needs no per-sensor row buffer.
    """
    minutes = F.unix_micros("event_time") / F.lit(60.0 * MICROS)
    by_type = [F.struct((-F.count_if(F.col("sensor_type") == t)).alias("n"), F.lit(t).alias("type")) for t in SENSOR_TYPES]
    return readings.where(~F.isnan("value")).groupBy("sensor_id").agg(
        F.array_min(F.array(*by_type))["type"].alias("sensor_type"),
        F.count(F.lit(1)).alias("n_readings"),
        F.covar_samp(minutes, "value").alias("_cov"),
        F.var_samp(minutes).alias("_var"),
    ).where((F.col("n_readings") >= 3) & (F.col("_var") > 0)).select(
        "sensor_id", "sensor_type", "n_readings", (F.col("_cov") / F.col("_var")).alias("slope_per_min"))


def type_correlation(averages: DataFrame) -> DataFrame:
    """Pearson correlation of each machine's temperature and vibration averages
    of the same window."""
    of_type = lambda name: F.max(F.when((F.col("sensor_type") == name) & ~F.isnan("avg_value"), F.col("avg_value")))
    pairs = averages.groupBy("machine_id", "window_start").agg(
        of_type("TEMPERATURE").alias("_t"), of_type("VIBRATION").alias("_v")).dropna(subset=["_t", "_v"])
    agg = pairs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_windows"), F.covar_samp("_t", "_v").alias("_cov"),
        F.stddev_samp("_t").alias("_st"), F.stddev_samp("_v").alias("_sv"))
    # Not F.corr, which divides by zero where one side is constant.
    ok = (F.col("n_windows") >= 3) & (F.col("_st") > 0) & (F.col("_sv") > 0)
    return agg.select("machine_id", "n_windows", F.when(ok, F.col("_cov") / F.col("_st") / F.col("_sv")).alias("corr"))


def clock_skew_by_sensor(readings: DataFrame, device_offset: str = "+03:00") -> DataFrame:
    """Payload time read at the device offset minus record time, in ms."""
    skew = (local_micros(F.col("reading_ts")) - F.lit(offset_seconds(device_offset) * MICROS)
            - F.unix_micros("event_time")) / F.lit(1000.0)
    return readings.withColumn("_skew", skew).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("_skew").alias("min_skew_ms"), F.avg("_skew").alias("avg_skew_ms"),
        F.max("_skew").alias("max_skew_ms"))


def sensor_last_seen(readings: DataFrame) -> DataFrame:
    """Per sensor: its latest reading (by record time, then topic position)
    and its reading count."""
    last = F.max_by(F.struct("machine_id", "event_time", "reading_ts", "value"),
                    F.struct("event_time", "partition", "offset"))
    return readings.groupBy("sensor_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("n_readings")).select(
        "sensor_id", F.col("_l.machine_id").alias("machine_id"),
        F.col("_l.event_time").alias("last_event_time"), F.col("_l.reading_ts").alias("last_reading_ts"),
        F.col("_l.value").alias("last_value"), "n_readings")


def machine_type_coverage(readings: DataFrame) -> DataFrame:
    """Distinct sensors per type on each machine, and the types it lacks."""
    per = readings.select("machine_id", "sensor_type", "sensor_id").distinct()
    agg = per.groupBy("machine_id").agg(
        *[F.count_if(F.col("sensor_type") == t).alias(f"n_{t.lower()}") for t in SENSOR_TYPES])
    missing = F.filter(
        F.array(*[F.when(F.col(f"n_{t.lower()}") == 0, F.lit(t)) for t in SENSOR_TYPES]),
        lambda x: x.isNotNull())
    return agg.select("machine_id", "n_temperature", "n_pressure", "n_vibration",
                      missing.alias("missing_types"))


def inspection_context(inspections: DataFrame, readings: DataFrame) -> DataFrame:
    """Each inspection with a summary of its sensor's readings before it."""
    ins = inspections.select("inspection_id", F.lower("sensor_id").alias("sensor_id"), "inspected_at", "faulty")
    r = readings.select("sensor_id", "event_time", "value")
    j = ins.join(r, (ins.sensor_id == r.sensor_id) & (r.event_time < ins.inspected_at), "left").drop(r.sensor_id)
    return j.groupBy("inspection_id", "sensor_id", "faulty").agg(
        F.count("event_time").alias("n_readings"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.avg(_finite()).alias("avg_value"),
        F.stddev_samp(_finite()).alias("stddev_value"),
        F.count_distinct(_finite()).alias("n_distinct_values"),
        F.max("event_time").alias("last_event_time"),
    ).select("inspection_id", "sensor_id", "faulty", "n_readings", "n_nan", "avg_value", "stddev_value",
             "n_distinct_values", "last_event_time")


def stuck_sensors(readings: DataFrame, min_run: int = 20, cell: str = "10 seconds") -> DataFrame:
    """Runs of at least ``min_run`` consecutive identical non-NaN values.

    Readings are ordered by (event_time, partition, offset).  Runs are found
    inside each (sensor, time cell), from the places where they start, so a
    task sorts its readings once and holds no other copy of them.  Only the
    first and last run of a cell can continue into a neighbouring cell; these
    and the long runs are ordered per sensor and stitched.
    """
    order = ["event_time", "partition", "offset"]
    cell_us = interval_micros(cell)
    whole = Window.partitionBy("sensor_id", "_cell")
    w = whole.orderBy(*order)
    prev = F.col("_prev")
    starts = prev.isNull() | F.isnan("value") | F.isnan(prev) | (F.col("value") != prev)
    r = readings.select("sensor_id", "value", *order, F.floor(F.unix_micros("event_time") / F.lit(cell_us)).alias("_cell"))
    r = r.withColumns({
        "_prev": F.lag("value").over(w), "_before": F.lag("event_time").over(w), "_row": F.row_number().over(w),
        "_n": F.count(F.lit(1)).over(whole), "_end": F.max("event_time").over(whole)})
    runs = r.where(starts).withColumns({"_next": F.lead("_row").over(w), "_until": F.lead("_before").over(w)}).select(
        "sensor_id", "_cell", "_row", "value", F.col("event_time").alias("run_start"),
        F.coalesce("_until", "_end").alias("run_end"),
        (F.coalesce("_next", F.col("_n") + 1) - F.col("_row")).alias("run_length"),
        (F.col("_row") == 1).alias("_first"), F.col("_next").isNull().alias("_last"))
    runs = runs.where(F.col("_first") | F.col("_last") | (F.col("run_length") >= min_run))

    by_sensor = Window.partitionBy("sensor_id").orderBy("_cell", "_row")
    p_val, p_last = F.lag("value").over(by_sensor), F.lag("_last").over(by_sensor)
    joins = F.col("_first") & p_last & (F.col("value") == p_val) & ~F.isnan("value")
    runs = runs.withColumn("_new", F.when(F.coalesce(joins, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_new").over(by_sensor.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("sensor_id", "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
        F.sum("run_length").alias("run_length"), F.min("value").alias("value"),
    ).where((F.col("run_length") >= min_run) & ~F.isnan("value")).select(
        "sensor_id", "run_start", "run_end", "run_length", "value")


def sensor_baseline_clipped(readings: DataFrame, sigmas: float = 3.0, min_values: int = 3) -> DataFrame:
    """Per-sensor mean and spread after repeated ``sigmas``-sigma clipping.

    A cut keeps the values around the mean, so those kept so far lie between
    two values, and a sensor's state is one small row: these two with the
    count, mean and deviation.  Each round is one pass over the stored values
    of the sensors that still change; whenever these have become few, their
    values are stored apart.
    """
    spark = readings.sparkSession
    stats = [F.count(F.lit(1)).alias("n_kept"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread"),
             F.min("value").alias("low"), F.max("value").alias("high")]
    states = new_work_dir(spark, "baselines")

    def stored(state: DataFrame, number: int) -> DataFrame:
        state.write.parquet(f"{states}/{number}")
        return spark.read.schema(state.schema).parquet(f"{states}/{number}")

    values = kept(readings.where(~F.isnan("value")).select("sensor_id", "value"), "baseline-values")
    state = stored(values.groupBy("sensor_id").agg(*stats).where(F.col("n_kept") >= min_values).select(
        "sensor_id", F.col("n_kept").alias("n_values"), *_BASELINE, F.lit(False).alias("done"), F.lit(0).alias("rounds")), 0)
    # The rounded mean of equal values can differ from them, while their deviation is zero.
    stays = F.col("value").between(F.col("low"), F.col("high")) & (
        (F.col("low") == F.col("high")) | (F.abs(F.col("value") - F.col("mean")) <= F.lit(sigmas) * F.col("spread")))
    active, n_stored = state, None
    for number in count(1):  # ends, as every further round drops a value
        before = active.select("sensor_id", "n_values", F.col("n_kept").alias("n_before"), "mean", "spread", "low", "high")
        after = values.join(before, "sensor_id").where(stays).select("sensor_id", "n_values", "n_before", "value") \
            .groupBy("sensor_id", "n_values", "n_before").agg(*stats)
        done = (F.col("n_kept") == F.col("n_before")) | (F.col("n_kept") < min_values)
        state = stored(after.select("sensor_id", "n_values", *_BASELINE, done.alias("done"), F.lit(number).alias("rounds")),
                       number)
        active = state.where(~F.col("done"))
        n_active = active.agg(F.sum("n_kept")).first()[0]
        if n_active is None:
            break
        if n_stored and n_active * 4 < n_stored:
            values = kept(values.join(active.select("sensor_id"), "sensor_id", "left_semi"), "baseline-values")
            n_stored = n_active
        n_stored = n_stored or n_active
    mean = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("mean"))
    return spark.read.schema(state.schema).option("recursiveFileLookup", "true").parquet(states).where("done").select(
        "sensor_id", "n_values", "n_kept", mean.alias("baseline_mean"), F.col("spread").alias("baseline_stddev"), "rounds")
