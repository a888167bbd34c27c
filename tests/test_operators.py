"""Operators on small hand-built inputs, with expected values worked out by hand
or by a brute-force twin."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from plantwatch.config import HealthRules
from plantwatch.functions import text
from plantwatch.operators import averages, health, sensors, series
from plantwatch.schemas import READINGS

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
M1 = "00000000-0000-0000-0000-000000000001"
S1 = "00000000-0000-0000-0001-000000000001"
S2 = "00000000-0000-0000-0002-000000000001"
S3 = "00000000-0000-0000-0003-000000000001"


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def local(h, m, s, us=0):
    return datetime(2025, 1, 1, h, m, s, us)


def readings_df(spark, rows):
    """rows: (event seconds, sensor, type, value, payload time) on machine M1."""
    data = [(0, i, sid, M1, typ, float(v), pt, at(t)) for i, (t, sid, typ, v, pt) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS)


@pytest.fixture(scope="module")
def fixture_readings(spark):
    return readings_df(spark, [
        (0, S2, "TEMPERATURE", 90, local(3, 0, 0)),
        (4, S1, "TEMPERATURE", 100, local(3, 0, 42)),
        (5, S3, "PRESSURE", 40, local(3, 0, 5)),
        (9.999, S1, "TEMPERATURE", 98, local(3, 0, 9)),
        (10, S1, "TEMPERATURE", 80.125, local(3, 0, 10)),
    ])


def test_window_averages(fixture_readings):
    rows = averages.window_averages(fixture_readings).orderBy("window_start", "sensor_type").collect()
    got = [(r.window_start.replace(tzinfo=None), r.sensor_type, r.sensor_id, r.avg_value, r.n_readings, r.last_ts)
           for r in rows]
    t = T0.replace(tzinfo=None)
    assert got == [
        (t, "PRESSURE", S3, 40.0, 1, local(3, 0, 5)),
        (t, "TEMPERATURE", S2, 96.0, 3, local(3, 0, 42)),
        (t + timedelta(seconds=10), "TEMPERATURE", S1, 80.125, 1, local(3, 0, 10)),
    ]


def _avg_rows(spark, values, sensor_type="TEMPERATURE", machine=M1, step=10):
    rows = [(machine, sensor_type, at(i * step), at(i * step + 10), S1, float(v), 1, local(3, 0, 0))
            for i, v in enumerate(values)]
    schema = ("machine_id string, sensor_type string, window_start timestamp, window_end timestamp, "
              "sensor_id string, avg_value double, n_readings bigint, last_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)


HEALTH_CASES = [
    ({"TEMPERATURE": [85], "PRESSURE": [25, 45], "VIBRATION": [2500]}, 100, "EXCELLENT", 4),
    ({"TEMPERATURE": [95]}, 95, "EXCELLENT", 1),
    ({"TEMPERATURE": [96]}, 90, "EXCELLENT", 1),
    ({"TEMPERATURE": [86], "VIBRATION": [2501]}, 88, "GOOD", 2),
    ({"TEMPERATURE": [96], "PRESSURE": [24], "VIBRATION": [2501]}, 75, "GOOD", 3),
    ({"TEMPERATURE": [96], "PRESSURE": [46, 46]}, 74, "FAIR", 3),
    ({"TEMPERATURE": [96], "PRESSURE": [46, 46], "VIBRATION": [2501, 2501]}, 60, "FAIR", 5),
    ({"TEMPERATURE": [96, 96], "VIBRATION": [2501] * 3}, 59, "POOR", 5),
    ({"TEMPERATURE": [96] * 3, "PRESSURE": [46] * 2, "VIBRATION": [2501] * 2}, 40, "POOR", 7),
    ({"TEMPERATURE": [96] * 3, "PRESSURE": [46] * 3, "VIBRATION": [2501]}, 39, "CRITICAL", 7),
    ({"TEMPERATURE": [96] * 3, "PRESSURE": [46] * 3, "VIBRATION": [2501] * 3}, 25, "CRITICAL", 9),
    ({"TEMPERATURE": [float("nan")]}, 100, "EXCELLENT", 1),
]


@pytest.mark.parametrize("case", HEALTH_CASES)
def test_health_bands(spark, case):
    by_type, score, status, n = case
    df = None
    for typ, vals in by_type.items():
        part = _avg_rows(spark, vals, typ, step=10)
        df = part if df is None else df.unionByName(part)
    rules = HealthRules(window="120 seconds")
    row = health.health_scores(df, rules).collect()
    assert len(row) == 1
    assert (row[0].score, row[0].status, row[0].n_metrics) == (score, status, n)


def test_health_clamps_at_zero(spark):
    row = health.health_scores(_avg_rows(spark, [96] * 11), HealthRules(window="120 seconds")).collect()
    assert (row[0].score, row[0].status, row[0].n_metrics) == (0.0, "CRITICAL", 11)


@pytest.mark.parametrize("value,expected", [
    (1.005, "1.00"), (0.125, "0.13"), (0.375, "0.38"), (80.125, "80.13"), (-0.125, "-0.13"),
    (2.675, "2.67"), (96.0, "96.00"), (1234567.891, "1234567.89"), (float("nan"), "NaN"),
])
def test_fixed_half_up(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v double").select(text.fixed_half_up(F.col("v"), 2)).first()[0]
    assert got == expected


@pytest.mark.parametrize("ts,expected", [
    (local(3, 0, 0), "2025-01-01T03:00"),
    (local(3, 0, 42), "2025-01-01T03:00:42"),
    (local(3, 0, 0, 500000), "2025-01-01T03:00:00.500"),
    (local(3, 0, 1, 123456), "2025-01-01T03:00:01.123456"),
])
def test_iso_text(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert df.select(text.iso_local_text(F.col("t"), keep_zero_seconds=False)).first()[0] == expected


def test_aligned_series_dashboard(spark):
    lab = {"machineId": "M1", "metricType": "TEMPERATURE"}
    rows = [("sensor_stats", {**lab, "sensorId": "s1"}, 80.0, 10_000),
            ("sensor_stats", {**lab, "sensorId": "s1"}, 100.0, 70_000),
            ("sensor_stats", {**lab, "sensorId": "s2"}, 90.0, 60_000),
            ("other", {"job": "x"}, 1.0, 60_000)]
    df = spark.createDataFrame(rows, "metric string, labels map<string,string>, value double, ts_ms bigint")
    trends = series.machine_trends(series.aligned_series(df)).orderBy("t_ms").collect()
    got = {r.t_ms // 1000: r.avg_value for r in trends}
    assert got == {60: 85.0, 120: 95.0, 180: 95.0, 240: 95.0, 300: 95.0, 360: 100.0}


def _random_readings(spark, seed, n=400):
    rnd = random.Random(seed)
    rows = []
    t = 0.0
    for i in range(n):
        t += rnd.choice([0.5, 1, 3, 12, 29.9, 30, 45, 61, 90])
        sid = rnd.choice([S1, S2])
        v = rnd.choice([1.0, 1.0, 1.0, 2.0, float("nan")])
        rows.append((rnd.randint(0, 2), i, sid, M1, "PRESSURE", v, local(3, 0, 0), at(t)))
    return rows, spark.createDataFrame(rows, READINGS)


def test_sessions_and_gaps_match_brute_force(spark):
    rows, df = _random_readings(spark, 1)
    got_sessions = {(r.sensor_id, r.session_start, r.n_readings) for r in sensors.sensor_sessions(df).collect()}
    got_gaps = {(r.sensor_id, r.gap_start, r.gap_s) for r in sensors.reporting_gaps(df).collect()}
    exp_sessions, exp_gaps = set(), set()
    for sid in (S1, S2):
        times = sorted(r[7] for r in rows if r[2] == sid)
        start, n, prev = times[0], 0, None
        for t in times:
            if prev is not None and (t - prev).total_seconds() >= 30:
                exp_sessions.add((sid, start, n))
                start, n = t, 0
            n += 1
            prev = t
        exp_sessions.add((sid, start, n))
        distinct = sorted(set(times))
        for a, b in zip(distinct, distinct[1:]):
            if (b - a).total_seconds() > 60:
                exp_gaps.add((sid, a, (b - a).total_seconds()))
    norm = lambda s: {(x[0], x[1].replace(tzinfo=timezone.utc) if x[1].tzinfo is None else x[1], x[2]) for x in s}
    assert norm(got_sessions) == norm(exp_sessions)
    assert {(a, b, round(c, 6)) for a, b, c in norm(got_gaps)} == {(a, b, round(c, 6)) for a, b, c in norm(exp_gaps)}


def test_stuck_runs_match_brute_force(spark):
    rows, df = _random_readings(spark, 2, n=1500)
    got = {(r.sensor_id, r.run_length, r.value) for r in sensors.stuck_sensors(df, min_run=4).collect()}
    exp = set()
    for sid in (S1, S2):
        seq = sorted((r[7], r[0], r[1], r[5]) for r in rows if r[2] == sid)
        run_v, run_n = None, 0
        for _, _, _, v in seq + [(None, None, None, float("nan"))]:
            if not math.isnan(v) and v == run_v:
                run_n += 1
                continue
            if run_v is not None and run_n >= 4:
                exp.add((sid, run_n, run_v))
            run_v, run_n = (None, 0) if math.isnan(v) else (v, 1)
    assert got == exp


def test_stuck_runs_read_each_reading_once(spark):
    rows = spark.range(90).selectExpr(
        "'s' AS sensor_id", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS event_time",
        "CASE WHEN id BETWEEN 7 AND 52 THEN 1.5 WHEN id = 60 THEN double('NaN') ELSE double(id) END AS value")
    runs = sensors.stuck_sensors(rows)
    assert [(r.run_start.timestamp(), r.run_end.timestamp(), r.run_length, r.value) for r in runs.collect()] == [
        (7, 52, 46, 1.5)]
    assert runs._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
