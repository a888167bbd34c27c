"""Reports on the topic, the registry, the fleet and stored series, on small made-up
rows with expected values worked out by hand or by a plain Python version."""

import json
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plantwatch.functions import text
from plantwatch.operators import averages, health, ingest, registry, sensors, series, throughput
from plantwatch.schemas import READINGS, SERIES_SAMPLES
from tests.test_reports import NAN, RAW, T0, at, averages_df, ids, readings, rows_of


def raw(offset, second, key=None, partition=0, **changed):
    """A made-up topic record; ``value=None`` in ``changed`` makes a tombstone."""
    reading = {"sensorId": ids(1), "machineId": ids(2), "type": "PRESSURE", "value": 30.5,
               "timestamp": "2026-05-04T09:00:00.123"} | changed
    body = None if "tombstone" in changed else json.dumps(reading).encode()
    return (key, body, "plant", partition, offset, at(second), 0)


# --- topic ------------------------------------------------------------------------

def test_reports_on_partitions_and_keys(spark):
    good = f"{ids(1)}-PRESSURE"
    records = spark.createDataFrame([
        raw(0, 0, good.encode()), raw(1, 5, f" {good.upper()} ".encode()), raw(2, 4, b"other"), raw(3, 70, None),
        raw(4, 71, good.encode(), type="HUMIDITY"), raw(5, 72, good.encode(), tombstone=1),
        raw(0, 0, b"other", partition=1)], RAW)
    quality = ingest.partition_quality(records)
    assert rows_of(quality) == [(0, 6, 4, 2, 1, 0, 5, 0, 72, 1), (1, 1, 1, 0, 0, 0, 0, 0, 0, 0)]
    counts = ingest.reject_reason_counts(records).collect()
    assert [(r.partition, r.n_records, r.share) for r in counts] == [(0, 1, pytest.approx(1 / 6))] * 2
    assert len({r.reason for r in counts}) == 2
    assert rows_of(ingest.key_payload_mismatch(records)) == [(0, 2, "other", good), (0, 3, None, good), (1, 0, "other", good)]

    sizes = [len(r[1] or b"") for r in records.select("key", "value").orderBy("partition", "offset").collect()]
    assert rows_of(throughput.partition_throughput(records)) == [
        (0, 0, 3, sum(sizes[:3]), 3), (0, 60, 3, sum(sizes[3:6]), 1), (1, 0, 1, sizes[6], 1)]
    assert rows_of(throughput.hot_key_report(records, 2)) == [
        (1, good, 3, pytest.approx(3 / 7)), (2, "other", 2, pytest.approx(2 / 7))]


def test_clock_offsets(spark):
    rows = [(0, i, s, "a", "PRESSURE", 1.0, datetime(2026, 5, 4, 9) + timedelta(milliseconds=ms), at(0))
            for i, (s, ms) in enumerate([("s", -4), ("s", 1.5), ("s", 10), ("t", -3 * 3_600_000)])]
    assert rows_of(sensors.clock_skew_by_sensor(spark.createDataFrame(rows, READINGS))) == [
        ("s", 3, -4.0, 2.5, 10.0), ("t", 1, -10_800_000.0, -10_800_000.0, -10_800_000.0)]


def test_baseline_drops_outliers_until_none_remain(spark):
    pick, values = random.Random(7), {}
    for s in range(6):
        values[f"s{s}"] = [round(pick.gauss(50, 2), 2) for _ in range(40)] + [90.0, 400.0, 5000.0][: s % 4]
    values |= {"few": [1.0, 2.0], "same": [3.0] * 4}
    rows = [(i, s, "a", "PRESSURE", v) for s, vs in values.items() for i, v in enumerate([*vs, NAN])]
    found = {r.sensor_id: tuple(r)[1:] for r in sensors.sensor_baseline_clipped(readings(spark, rows)).collect()}
    assert set(found) == set(values) - {"few"}
    for s in found:
        kept, rounds = values[s], 0
        while True:
            rounds += 1
            mean, spread = statistics.mean(kept), statistics.stdev(kept)
            left = [v for v in kept if abs(v - mean) <= 3 * spread]
            if left == kept:
                break
            kept = left
        assert found[s] == (len(values[s]), len(kept), pytest.approx(mean), pytest.approx(spread), rounds)


def test_baseline_rounds_take_few_jobs(spark):
    values = [50.0 + i % 5 for i in range(200)] + [10.0 ** i for i in range(3, 9)]
    rows = readings(spark, [(i, "s", "a", "PRESSURE", v) for i, v in enumerate(values)])
    spark.sparkContext.setJobGroup("baseline", "baseline")
    try:
        n_values, n_kept, mean, rounds = sensors.sensor_baseline_clipped(rows).select(
            "n_values", "n_kept", "baseline_mean", "rounds").first()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("baseline"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (n_values, n_kept, mean, rounds) == (206, 200, pytest.approx(52.0), 7)
    assert jobs <= 6 * rounds  # each leaves its plan in the memory of the driver


def test_baseline_of_equal_values_beside_outliers(spark):
    rows = [(i, "s", "a", "PRESSURE", 0.1 if i < 47 else 900.0) for i in range(48)]
    assert rows_of(sensors.sensor_baseline_clipped(readings(spark, rows))) == [("s", 48, 47, 0.1, 0.0, 2)]


# --- registry ---------------------------------------------------------------------

def test_registry_against_readings(spark):
    rows = [("S", "a", "Pressure", None), ("s", "b", "PRESSURE", at(5)), ("s", "a", "PRESSURE", at(1)),
            ("t", "a", "VIBRATION", at(2)), ("t", "a", "VIBRATION", at(2)), ("u", "c", "PRESSURE", None)]
    current = registry.registry_current(spark.createDataFrame(
        rows, "sensor_id string, machine_id string, sensor_type string, registered_at timestamp"))
    assert rows_of(current) == [("s", "b", "PRESSURE", 5, 3, 2), ("t", "a", "VIBRATION", 2, 2, 1), ("u", "c", "PRESSURE", None, 1, 1)]
    r = readings(spark, [(0, "s", "a", "PRESSURE", 1), (1, "s", "b", "PRESSURE", 1), (2, "t", "a", "PRESSURE", 1),
                         (3, "x", "b", "PRESSURE", 1), (4, "x", "a", "VIBRATION", 1)])
    assert rows_of(registry.unregistered_sensors(r, current)) == [("x", ["a", "b"], ["PRESSURE", "VIBRATION"], 2, 3, 4)]
    assert rows_of(registry.sensor_machine_mismatch(r, current)) == [
        ("s", "a", "PRESSURE", "b", "PRESSURE", 1), ("t", "a", "PRESSURE", "a", "VIBRATION", 1)]
    assert rows_of(registry.silent_sensors(r, current)) == [("u", "c", "PRESSURE", None)]


# --- fleet ------------------------------------------------------------------------

def test_fleet_health(spark):
    rows = [("a", 0, 100.0, "EXCELLENT"), ("b", 0, 50.0, "POOR"), ("a", 30, 70.0, "FAIR"), ("a", 90, 72.0, "FAIR"),
            ("a", 120, 95.0, "EXCELLENT"), ("c", 0, 50.0, "POOR")]
    scores = spark.createDataFrame([(m, at(s), x, t) for m, s, x, t in rows],
                                   "machine_id string, window_start timestamp, score double, status string")
    assert rows_of(health.fleet_health_distribution(scores))[0] == (0, 3, 1, 0, 0, 2, 0, pytest.approx(200 / 3))
    assert rows_of(health.worst_machines(scores, 2)) == [(1, "b", 50.0, 50.0, 1), (2, "c", 50.0, 50.0, 1)]
    assert rows_of(health.health_status_transitions(scores)) == [
        ("a", 120, 90, "FAIR", "EXCELLENT", 95.0), ("a", 30, 0, "EXCELLENT", "FAIR", 70.0)]


def test_sliding_averages_equal_a_plain_version(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(150), "s", pick.choice("ab"), "PRESSURE", NAN if i == 9 else pick.randrange(100)) for i in range(80)]
    expected = []
    for machine in "ab":
        for start in range(-50, 150, 10):
            inside = [v for sec, _, m, _, v in rows if m == machine and start <= sec < start + 60]
            if inside:
                expected.append((machine, start, len(inside), pytest.approx(sum(inside) / len(inside), nan_ok=True)))
    found = averages.sliding_averages(readings(spark, rows)).select("machine_id", "window_start", "n_readings", "avg_value")
    assert sorted(rows_of(found), key=lambda r: r[:2]) == expected


def test_correlation_needs_three_windows_with_both_types(spark):
    pairs = [("a", 0, 1, 10), ("a", 10, 2, 30), ("a", 20, 4, 35), ("a", 30, NAN, 99), ("b", 0, 1, 1), ("b", 10, 2, 2)]
    temperatures = averages_df(spark, [(m, s, t) for m, s, t, _ in pairs] + [("c", 0, 1)])
    vibrations = averages_df(spark, [(m, s, v) for m, s, _, v in pairs]).withColumn("sensor_type", F.lit("VIBRATION"))
    expected = statistics.correlation([1, 2, 4], [10, 30, 35])
    assert rows_of(sensors.type_correlation(temperatures.union(vibrations))) == [("a", 3, pytest.approx(expected)), ("b", 2, None)]


# --- stored series ------------------------------------------------------------------

def test_series_reports(spark):
    one, two = {"machineId": "m", "metricType": "PRESSURE"}, {"machineId": "n", "env": "x"}
    samples = spark.createDataFrame(
        [("sensor_stats", one, v, t) for v, t in [(1.0, 0), (5.0, 0), (3.0, 59_999), (NAN, 60_000), (2.0, 360_001)]]
        + [("sensor_stats", two, 7.0, 60_000), ("up", {"job": "j"}, 1.0, 9_000_000)], SERIES_SAMPLES)
    first, second = "machineId=m,metricType=PRESSURE", "env=x,machineId=n"
    assert rows_of(series.series_gaps(samples)) == [(first, 60_000, 360_001, 300.001)]
    assert rows_of(series.stale_series(samples)) == [(second, "n", None, 60_000, 300.001)]
    assert rows_of(series.series_cardinality(samples)) == [
        ("sensor_stats", 2, 6, 1, 0, 360_001), ("up", 1, 1, 0, 9_000_000, 9_000_000)]
    deduped = series.sample_dedup(samples).where("ts_ms = 0").select("value", "n_copies")
    assert rows_of(deduped) == [(5.0, 2)]
    minutes = series.downsampled_series(samples).where(F.col("series_key").contains("PRESSURE")).drop("series_key")
    assert [r[:6] for r in rows_of(minutes)] == [
        (0, 3, 0, 1.0, 5.0, 3.0), (360_000, 1, 0, 2.0, 2.0, 2.0), (60_000, 1, 1, None, None, None)]
    estimates = {(r.metric, r.label_name): round(r.est_distinct) for r in series.approx_label_cardinality(samples).collect()}
    assert estimates == {("sensor_stats", "machineId"): 2, ("sensor_stats", "metricType"): 1,
                         ("sensor_stats", "env"): 1, ("up", "job"): 1}


def test_correlation_of_a_constant_side_is_null(spark):
    temperatures = averages_df(spark, [("a", s, 20.5) for s in (0, 10, 20)])
    vibrations = averages_df(spark, [("a", s, v) for s, v in ((0, 1), (10, 2), (20, 4))]).withColumn(
        "sensor_type", F.lit("VIBRATION"))
    assert rows_of(sensors.type_correlation(temperatures.union(vibrations))) == [("a", 3, None)]
