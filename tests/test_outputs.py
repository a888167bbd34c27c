"""Topic records, remote write, keyed tables, sketches and models."""

import glob
import math
import tempfile
from collections import Counter
from datetime import timezone

from pyspark.sql import functions as F

from plantwatch.operators import alert_topic, ingest, learning, outputs, throughput
from plantwatch.plans import analysis, models, monitoring
from plantwatch.sources import tables


def test_publish_round_trip(spark, odd_dir):
    readings = monitoring.readings(spark, odd_dir)
    records = outputs.publish_readings(readings).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "timestamp", F.lit(0).alias("timestampType"))
    back = ingest.classified(records)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    cols = ["sensor_id", "machine_id", "sensor_type", "reading_ts"]
    want = Counter((tuple(r[c] for c in cols), "nan" if math.isnan(r.value) else r.value)
                   for r in readings.collect())
    got = Counter((tuple(r[c] for c in cols), "nan" if math.isnan(r.value) else r.value)
                  for r in back.collect())
    assert got == want
    keys = back.select(F.decode("key", "UTF-8").alias("k"), "sensor_id", "sensor_type").collect()
    assert all(r.k == f"{r.sensor_id}-{r.sensor_type}" for r in keys)


def test_alert_records_parse_back(spark, small_dir):
    alerts = monitoring.threshold_alerts(spark, small_dir)
    recs = outputs.alert_topic_records(alerts).select(
        "key", "value", F.lit("a").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("window_start").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    parsed = alert_topic.alert_topic_parse(recs)
    assert parsed.count() == alerts.count()
    got = sorted((r.machine_id, r.temperature_value, r.is_alert, r.message) for r in parsed.collect())
    want = sorted((r.machine_id, r.avg_value, r.is_alert, r.message) for r in alerts.collect())
    assert got == want


def test_machine_report_agrees_with_parts(spark, small_dir):
    rep = {r.machine_id: r for r in monitoring.machine_report(spark, small_dir).collect()}
    reads = monitoring.readings(spark, small_dir)
    n = {r.machine_id: r.c for r in reads.groupBy("machine_id").agg(F.count("*").alias("c")).collect()}
    assert {m: r.n_readings for m, r in rep.items()} == n
    opens = Counter(r.machine_id for r in monitoring.threshold_alerts(spark, small_dir).collect() if r.is_alert)
    assert {m: r.n_alert_opens for m, r in rep.items() if r.n_alert_opens} == dict(opens)
    pooled = Counter(r.machine_id for r in monitoring.pooled_sensor_groups(spark, small_dir).collect())
    assert {m: r.n_pooled for m, r in rep.items() if r.n_pooled} == dict(pooled)


def test_heavy_hitters_are_exact_for_large_keys(spark, odd_dir):
    rec = tables.sensor_records(spark, odd_dir)
    total = rec.count()
    exact = {r.k: r.c for r in rec.where(F.col("key").isNotNull()).groupBy(
        F.decode("key", "UTF-8").alias("k")).agg(F.count("*").alias("c")).collect()}
    got = {r.key_text: r.est_records for r in throughput.heavy_hitter_keys(rec).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_quantiles_and_distinct_estimates(spark, small_dir):
    reads = monitoring.readings(spark, small_dir).where(~F.isnan("value"))
    values = {}
    for r in reads.collect():
        values.setdefault((r.machine_id, r.sensor_type), []).append(r.value)
    for r in analysis.value_quantiles(spark, small_dir).collect():
        vals = sorted(values[(r.machine_id, r.sensor_type)])
        n = len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[math.ceil(q * n) - 1]
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            close_rank = ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
            assert close_rank or abs(est - exact) <= 0.02 * abs(exact)
    active = analysis.approx_active_sensors(spark, small_dir).collect()
    exact = {r.m: r.c for r in monitoring.readings(spark, small_dir).groupBy(
        (F.floor(F.unix_seconds("event_time") / 60) * 60).alias("m")).agg(
        F.countDistinct("sensor_id").alias("c")).collect()}
    for r in active:
        m = int(r.minute.replace(tzinfo=timezone.utc).timestamp())
        assert abs(r.est_sensors - exact[m]) <= 0.05 * exact[m]


def test_clusters_are_a_kmeans_fixed_point(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clusters = models.machine_profile_clusters(spark, folder).collect()
    prof = {r.machine_id: [r.temperature, r.pressure, r.vibration] for r in learning.machine_profiles(
        analysis.deduped_readings(spark, folder).where(~F.isnan("value"))).collect()}
    assigned = {r.machine_id: r.cluster for r in clusters}
    assert set(assigned) == set(prof)
    cents = {}
    for m, c in assigned.items():
        cents.setdefault(c, []).append(prof[m])
    cents = {c: [sum(x) / len(pts) for x in zip(*pts)] for c, pts in cents.items()}
    for m, c in assigned.items():
        d = {k: sum((a - b) ** 2 for a, b in zip(prof[m], v)) for k, v in cents.items()}
        assert d[c] <= min(d.values()) + 1e-9
