"""Learned jobs: faulty-sensor scoring, temperature forecasts and machine
profile clusters.

Features are Spark aggregates over readings and averages; models are Spark ML
estimators trained on the executors.  The driver only orchestrates folds and
iterations and reads bounded results (fold metrics, k centroids).
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.config import SENSOR_TYPES
from plantwatch.functions.timecols import interval_micros

SENSOR_FEATURES = [
    "nan_share", "distinct_share", "spike_share", "repeat_share", "log_cv",
    "abs_mean_z", "log_std_ratio", "range_ratio", "is_temperature", "is_pressure",
]


def sensor_features(readings: DataFrame) -> DataFrame:
    """Per-sensor features from its readings (one row per reporting sensor).

    NaN share, distinct-value share, share of readings beyond four deviations,
    share of readings repeating their predecessor's value, spread and level
    relative to the sensor type's typical sensor.
    """
    finite = F.when(~F.isnan("value"), F.col("value"))
    base = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.isnan("value")).alias("_nan"),
        F.approx_count_distinct(finite, 0.02).alias("_distinct"),
        F.avg(finite).alias("_mean"),
        F.stddev_samp(finite).alias("_std"),
        F.min(finite).alias("_min"),
        F.max(finite).alias("_max"),
        F.min(F.struct(F.lit(0), F.col("sensor_type")))["sensor_type"].alias("sensor_type"),
    )
    per_type = base.groupBy("sensor_type").agg(
        F.expr("percentile_approx(_mean, 0.5)").alias("_t_mean"),
        F.expr("percentile_approx(_std, 0.5)").alias("_t_std"),
    )
    stats = base.select("sensor_id", "_mean", "_std")
    z = readings.join(stats, "sensor_id").where(~F.isnan("value") & (F.col("_std") > 0))
    spikes = z.groupBy("sensor_id").agg(
        F.count_if(F.abs(F.col("value") - F.col("_mean")) > 4 * F.col("_std")).alias("_spikes"))
    # Repeats of the previous value, found per (sensor, minute) so no task holds a whole sensor.
    w = Window.partitionBy("sensor_id", F.floor(F.unix_seconds("event_time") / 60)).orderBy(
        "event_time", "partition", "offset")
    rep = readings.withColumn("_prev", F.lag("value").over(w)).groupBy("sensor_id").agg(
        F.count_if(F.col("value") == F.col("_prev")).alias("_repeats"))
    f = base.join(per_type, "sensor_type", "left").join(spikes, "sensor_id", "left").join(rep, "sensor_id", "left")
    n = F.col("n_readings")
    eps = F.lit(1e-9)
    return f.select(
        "sensor_id", "sensor_type", "n_readings",
        (F.col("_nan") / n).alias("nan_share"),
        (F.coalesce(F.col("_distinct"), F.lit(0)) / n).alias("distinct_share"),
        (F.coalesce(F.col("_spikes"), F.lit(0)) / n).alias("spike_share"),
        (F.coalesce(F.col("_repeats"), F.lit(0)) / n).alias("repeat_share"),
        F.log1p(F.coalesce(F.col("_std") / (F.abs(F.col("_mean")) + eps), F.lit(0.0))).alias("log_cv"),
        F.coalesce(F.abs(F.col("_mean") - F.col("_t_mean")) / (F.col("_t_std") + eps), F.lit(0.0)).alias("abs_mean_z"),
        F.coalesce(F.log((F.col("_std") + eps) / (F.col("_t_std") + eps)), F.lit(0.0)).alias("log_std_ratio"),
        F.coalesce((F.col("_max") - F.col("_min")) / (F.col("_t_std") + eps), F.lit(0.0)).alias("range_ratio"),
        (F.col("sensor_type") == "TEMPERATURE").cast("double").alias("is_temperature"),
        (F.col("sensor_type") == "PRESSURE").cast("double").alias("is_pressure"),
    ).na.fill(0.0, SENSOR_FEATURES)


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=SENSOR_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                           maxIter=200, tol=1e-6),
    ])


def faulty_sensor_scores(readings: DataFrame, inspections: DataFrame, model_dir: str | None = None,
                         folds: int = 5) -> tuple[DataFrame, float | None]:
    """p_faulty per reporting sensor, and the cross-validated ROC AUC.

    Labelled inspections (non-null verdicts) are split into folds by sensor;
    each fold is scored by a model trained without it.  The final model is
    trained on all labels, saved under ``model_dir`` and scores every sensor.
    """
    feats = sensor_features(readings).cache()
    labels = inspections.where(F.col("faulty").isNotNull()).select(
        F.lower("sensor_id").alias("sensor_id"), F.col("faulty").cast("double").alias("label"))
    data = labels.join(feats, "sensor_id").withColumn(
        "_fold", F.pmod(F.xxhash64("sensor_id"), F.lit(folds))).cache()
    counts = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
    auc = None
    if len(counts) == 2:
        scored = None
        for k in range(folds):
            train, test = data.where(F.col("_fold") != k), data.where(F.col("_fold") == k)
            if train.select("label").distinct().count() < 2 or test.isEmpty():
                continue
            part = _classifier().fit(train).transform(test).select("label", "probability")
            scored = part if scored is None else scored.unionByName(part)
        if scored is not None:
            auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                                metricName="areaUnderROC").evaluate(scored)
        model = _classifier().fit(data)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/model")
            if "://" not in model_dir:
                os.makedirs(model_dir, exist_ok=True)
                with open(f"{model_dir}/metrics.json", "w") as fh:
                    json.dump({"cv_auc": auc, "label_counts": {str(k): v for k, v in counts.items()}}, fh)
        scores = model.transform(feats).select(
            "sensor_id", "n_readings", vector_to_array("probability")[1].alias("p_faulty"))
    else:
        # One class only: every sensor gets that class's share.
        share = float(next(iter(counts))) if counts else 0.0
        scores = feats.select("sensor_id", "n_readings", F.lit(share).alias("p_faulty"))
    return scores, auc


def temperature_forecast(averages: DataFrame, sensor_type: str = "TEMPERATURE", width: str = "10 seconds",
                         holdout: str = "5 minutes") -> DataFrame:
    """Forecast each machine's next window average from earlier windows.

    Features are the previous three averages and the mean of all earlier
    averages; a linear model predicts the change from the previous average.
    Windows in the last ``holdout`` of event time are the test set; the model
    is used only if it beats repeating the previous average on the training
    windows, otherwise the forecast is that previous average.
    """
    step = interval_micros(width)
    t = averages.where((F.col("sensor_type") == sensor_type) & ~F.isnan("avg_value")).select(
        "machine_id", "window_start", "avg_value")
    w = Window.partitionBy("machine_id").orderBy("window_start")
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    feats = t.select(
        "machine_id", "window_start", F.col("avg_value").alias("actual"),
        F.lag("avg_value", 1).over(w).alias("lag1"),
        F.lag("window_start", 1).over(w).alias("_lag1_start"),
        F.lag("avg_value", 2).over(w).alias("lag2"),
        F.lag("avg_value", 3).over(w).alias("lag3"),
        F.avg("avg_value").over(past).alias("past_mean"),
    ).where(F.col("lag1").isNotNull()
            & (F.unix_micros("window_start") - F.unix_micros("_lag1_start") == F.lit(step)))
    feats = feats.select(
        "*",
        (F.col("lag1") - F.coalesce("lag2", "lag1")).alias("d12"),
        (F.col("lag1") - F.coalesce("lag3", "lag2", "lag1")).alias("d13"),
        (F.col("lag1") - F.col("past_mean")).alias("dmean"),
        (F.col("actual") - F.col("lag1")).alias("target"),
    )
    end = t.select(F.max(F.unix_micros("window_start")) + F.lit(step)).scalar()
    cutoff = end - F.lit(interval_micros(holdout))
    is_test = F.unix_micros("window_start") >= cutoff
    train, test = feats.where(~is_test), feats.where(is_test)
    asm = VectorAssembler(inputCols=["d12", "d13", "dmean"], outputCol="features")
    if train.isEmpty():
        return test.select("machine_id", "window_start", "actual", F.col("lag1").alias("forecast"))
    # The last stretch of training time is not fitted: it decides whether the model beats repeating lag1.
    is_late = F.unix_micros("window_start") >= cutoff - F.lit(interval_micros(holdout))
    fitted, late = train.where(~is_late), train.where(is_late)
    if fitted.isEmpty():
        return test.select("machine_id", "window_start", "actual", F.col("lag1").alias("forecast"))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.01).fit(asm.transform(fitted))
    error = F.abs(F.col("target") - F.col("prediction"))
    gain = F.abs("target") - error
    trial = model.transform(asm.transform(late)).agg(
        F.avg(gain).alias("gain"), (F.stddev(gain) / F.sqrt(F.count("*"))).alias("noise")).first()
    use_model = trial["gain"] is not None and trial["gain"] > 2 * (trial["noise"] or 0)
    pred = model.transform(asm.transform(test))
    forecast = (F.col("lag1") + F.col("prediction")) if use_model else F.col("lag1")
    return pred.select("machine_id", "window_start", "actual", forecast.alias("forecast"))


def machine_profiles(readings: DataFrame) -> DataFrame:
    """Mean value per sensor type for machines that report all three,
    standardized to mean 0 and sample deviation 1 over those machines."""
    means = readings.where(~F.isnan("value")).groupBy("machine_id").agg(
        *[F.avg(F.when(F.col("sensor_type") == t, F.col("value"))).alias(t.lower()) for t in SENSOR_TYPES])
    cols = [t.lower() for t in SENSOR_TYPES]
    full = means.dropna(subset=cols)
    st = full.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])
    m = {c: st.select(f"m_{c}").scalar() for c in cols}
    s = {c: st.select(f"s_{c}").scalar() for c in cols}
    return full.select("machine_id", *[
        F.when((s[c] > 0) & s[c].isNotNull(), (F.col(c) - m[c]) / s[c]).otherwise(F.lit(0.0)).alias(c)
        for c in cols])


def machine_profile_clusters(readings: DataFrame, k: int = 5, seed: int = 7, max_refine: int = 100) -> DataFrame:
    """k-means clusters of machine profiles, refined to a fixed point.

    Spark ML's k-means gives the start; Lloyd steps then alternate assigning
    each machine to its nearest centroid and moving centroids to their
    members' mean until no assignment changes.  Only the k centroids reach
    the driver.
    """
    cols = [t.lower() for t in SENSOR_TYPES]
    prof = machine_profiles(readings).cache()
    n_distinct = prof.select(*cols).distinct().count()
    kk = max(1, min(k, n_distinct))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    if kk > 1:
        km = KMeans(k=kk, seed=seed, maxIter=100, tol=0.0, initSteps=5).fit(vec)
        assigned = km.transform(vec).select("machine_id", *cols, F.col("prediction").alias("cluster"))
    else:
        assigned = prof.select("machine_id", *cols, F.lit(0).alias("cluster"))
    assigned = assigned.cache()

    def centroids(df):
        rows = df.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        return {r["cluster"]: [r[c] for c in cols] for r in rows}

    def nearest(df, cents):
        ids = sorted(cents)
        dists = [sum((F.col(c) - F.lit(cents[i][j])) ** 2 for j, c in enumerate(cols)) for i in ids]
        best = F.lit(ids[0])
        best_d = dists[0]
        for i, d in zip(ids[1:], dists[1:]):
            better = d < best_d - F.lit(1e-12)
            best = F.when(better, F.lit(i)).otherwise(best)
            best_d = F.when(better, d).otherwise(best_d)
        return df.withColumn("_new", best).withColumn("_d2", best_d)

    for _ in range(max_refine):
        cents = centroids(assigned)
        step = nearest(assigned, cents).cache()
        changed = step.where(F.col("_new") != F.col("cluster")).count()
        assigned = step.select("machine_id", *cols, F.col("_new").alias("cluster")).cache()
        if changed == 0:
            break
    else:
        raise RuntimeError(f"clusters still change after {max_refine} steps")
    cents = centroids(assigned)
    final = nearest(assigned, cents)
    # Number the non-empty clusters 0..n-1 (the k ids are known on the driver).
    renumber = F.lit(None).cast("int")
    for new, old in enumerate(sorted(cents)):
        renumber = F.when(F.col("_new") == F.lit(old), F.lit(new)).otherwise(renumber)
    return final.select("machine_id", renumber.alias("cluster"),
                        F.sqrt(F.greatest(F.lit(0.0), F.col("_d2"))).alias("distance_to_centroid"))
