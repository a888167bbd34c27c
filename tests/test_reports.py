"""Reports, stores and per-sensor summaries on small made-up rows, with expected
values worked out by hand or by a plain Python version."""

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from plantwatch.operators import alert_topic, averages, health, ingest, report, sensors, series
from plantwatch.schemas import READINGS
from plantwatch.sources import stores, tables

T0 = datetime(2026, 5, 4, 6, tzinfo=timezone.utc)
NAN = float("nan")
RAW = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def rows_of(df):
    """Rows with UTC times counted in seconds from T0."""
    plain = lambda v: (v.astimezone(timezone.utc) - T0).total_seconds() if isinstance(v, datetime) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=str)


def ids(n):
    return f"00000000-0000-0000-0000-{n:012d}"


def readings(spark, rows):
    """rows: (second, sensor, machine, type, value)"""
    return spark.createDataFrame(
        [(0, i, s, m, t, float(v), datetime(2026, 5, 4, 9) + timedelta(seconds=sec), at(sec))
         for i, (sec, s, m, t, v) in enumerate(rows)], READINGS)


def averages_df(spark, rows):
    """rows: (machine, second, value), all temperatures"""
    return spark.createDataFrame(
        [(m, "TEMPERATURE", at(s), at(s + 10), "s", float(v), 1, datetime(2026, 5, 4, 9)) for m, s, v in rows],
        "machine_id string, sensor_type string, window_start timestamp, window_end timestamp, sensor_id string, "
        "avg_value double, n_readings long, last_ts timestamp_ntz")


def alert_record(offset, machine, sensor, opened, second, partition=0):
    value = {"machineId": ids(machine), "sensorId": ids(sensor), "type": "TEMPERATURE", "temperatureValue": 96.5,
             "isAlertState": opened, "message": "made up"}
    return (ids(machine).encode(), json.dumps(value).encode(), "alerts", partition, offset, at(second), 0)


# --- health ---------------------------------------------------------------------

def test_rank_counts_machines_with_lower_scores(spark):
    rows = [("a", 0, 90.0), ("b", 0, 70.0), ("c", 0, 70.0), ("d", 0, 100.0), ("a", 30, 100.0)]
    scores = spark.createDataFrame([(m, at(s), x) for m, s, x in rows], "machine_id string, window_start timestamp, score double")
    assert rows_of(health.machine_health_rank(scores)) == [
        ("a", 0, 90.0, 3, 4), ("a", 30, 100.0, 1, 1), ("b", 0, 70.0, 1, 4), ("c", 0, 70.0, 1, 4), ("d", 0, 100.0, 4, 4)]


def health_log(spark):
    day = 86_400
    rows = [("a", 0, 90.0, 10), ("a", 0, 50.0, 20), ("a", 0, 40.0, 20), ("a", 0, NAN, 30), ("a", 30, 60.0, 5),
            ("a", 3 * day, 80.0, 5), ("b", 0, NAN, 5), ("b", day, 59.9, 5), ("b", day, 59.9, 5)]
    return spark.createDataFrame([(m, at(s), x, "GOOD", None, at(w)) for m, s, x, w in rows],
                                 "machine_id string, window_start timestamp, score double, status string, "
                                 "n_metrics long, written_at timestamp")


def test_daily_report_takes_the_last_version_of_each_window(spark):
    assert rows_of(health.health_daily_report(health_log(spark))) == [
        ("a", date(2026, 5, 4), 2, 50.0, 40.0, 1, None), ("a", date(2026, 5, 7), 1, 80.0, 80.0, 0, 50.0),
        ("b", date(2026, 5, 5), 1, 59.9, 59.9, 1, None)]


def test_compaction_keeps_every_row_in_one_file_per_date(spark, tmp_path):
    log, root = health_log(spark), str(tmp_path / "history")
    stores.store_history(log.repartition(4), root)
    before = spark.read.parquet(stores.newest_version(spark, root)).select(F.col("_metadata.file_path")).distinct().count()
    for _ in range(2):
        found = stores.compact_history(spark, root).collect()
        assert Counter(map(str, log.collect())) == Counter(str(r) for r in spark.createDataFrame(
            [tuple(r)[:6] for r in found], log.schema).collect())
        assert len({r.file for r in found}) == len({(r.file, r.date) for r in found}) == len({r.date for r in found}) == 3
    assert before > 3


# --- averages -------------------------------------------------------------------

def test_sliding_windows_from_panes_equal_direct_sums(spark):
    values = [("a", 0, 0.1), ("a", 9, 0.2), ("a", 10, 0.3), ("a", 59, 1e300), ("a", 130, NAN), ("a", 131, 1.0),
              ("b", 61, 0.1), ("b", 62, 0.2)]
    readings = spark.createDataFrame([(m, "PRESSURE", at(s), x) for m, s, x in values],
                                     "machine_id string, sensor_type string, event_time timestamp, value double")
    expected = []
    for machine in "ab":
        for start in range(-50, 140, 10):
            inside = [x for m, s, x in values if m == machine and start <= s < start + 60]
            if inside:
                mean = NAN if any(x != x for x in inside) else float(sum(Decimal(repr(x)) for x in inside) / len(inside))
                expected.append((machine, "PRESSURE", float(start), start + 60.0, mean, len(inside)))
    assert str(rows_of(averages.sliding_averages(readings))) == str(sorted(expected, key=str))


# --- alerts ---------------------------------------------------------------------


def test_alert_topic_reports(spark):
    records = spark.createDataFrame([
        alert_record(0, 1, 5, True, 10), alert_record(1, 1, 5, True, 10), alert_record(2, 1, 5, False, 40),
        alert_record(3, 1, 5, True, 60), alert_record(4, 1, 6, True, 80), alert_record(5, 2, 7, True, 5)], RAW)
    deduped = alert_topic.alert_topic_dedup(alert_topic.alert_topic_parse(records))
    assert sorted(r.offset for r in deduped.collect()) == [0, 2, 3, 4, 5]
    episodes = alert_topic.alert_topic_episodes(deduped).select("machine_id", "opened_at", "closed_at", "end_reason")
    assert rows_of(episodes) == [(ids(1), 10, 40, "closed"), (ids(1), 60, None, "reopened"), (ids(1), 80, None, "open"),
                                 (ids(2), 5, None, "open")]
    counts = alert_topic.alert_counts_by_machine(records)
    assert rows_of(counts) == [(ids(1), 5, 0, 1, 3, 1, 96.5), (ids(2), 1, 0, 0, 1, 0, 96.5)]

    inspections = spark.createDataFrame(
        [(1, ids(5), at(30), True), (2, ids(5), at(70), None), (4, ids(5), at(90), False), (3, ids(5), at(90), True),
         (5, ids(6).upper(), at(80), False), (6, ids(9), at(90), True)],
        "inspection_id long, sensor_id string, inspected_at timestamp, faulty boolean")
    assert rows_of(alert_topic.alert_followup(deduped, inspections)) == [
        (ids(5), 2, 60, 3, 90, True), (ids(6), 1, 80, 5, 80, False), (ids(7), 1, 5, None, None, None)]

    appends = spark.createDataFrame(
        [("alerts", 0, 0, at(12)), ("alerts", 0, 0, at(99)), ("alerts", 0, 1, at(90)), ("alerts", 0, 2, at(39)),
         ("other", 0, 3, at(61)), ("alerts", 7, 4, at(81))], "topic string, partition long, offset long, appended_at timestamp")
    found = {r.machine_id: tuple(r)[1:] for r in alert_topic.alert_lag_report(records, appends).collect()}
    assert found == {ids(1): (4, 2, pytest.approx(-1.001), pytest.approx(0.499), pytest.approx(1.999)),
                     ids(2): (1, 1, None, None, None)}


# --- readings ---------------------------------------------------------------------

def test_retries_count_once_by_their_first_delivery(spark):
    r = readings(spark, [(0, "s", "a", "PRESSURE", 1), (0, "s", "a", "PRESSURE", 1), (0, "s", "a", "PRESSURE", NAN),
                         (0, "s", "a", "PRESSURE", NAN), (1, "s", "a", "PRESSURE", 1)])
    assert sorted(x.offset for x in ingest.readings_dedup(r).collect()) == [0, 2, 4]


def test_per_sensor_summaries(spark):
    r = readings(spark, [(0, "s", "a", "PRESSURE", 1), (59, "s", "a", "PRESSURE", 3), (59.5, "s", "a", "PRESSURE", NAN),
                         (60, "s", "b", "PRESSURE", 5), (61, "t", "a", "VIBRATION", 7)])
    rollups = sensors.minute_rollups(r).select("sensor_id", "minute", "machine_id", "n_readings", "n_nan", "min_value",
                                               "max_value", "avg_value")
    assert rows_of(rollups) == [("s", 0, "a", 3, 1, 1.0, 3.0, 2.0), ("s", 60, "b", 1, 0, 5.0, 5.0, 5.0),
                                ("t", 60, "a", 1, 0, 7.0, 7.0, 7.0)]
    last = sensors.sensor_last_seen(r).select("sensor_id", "machine_id", "last_event_time", "last_value", "n_readings")
    assert rows_of(last) == [("s", "b", 60, 5.0, 4), ("t", "a", 61, 7.0, 1)]
    assert rows_of(sensors.machine_type_coverage(r)) == [
        ("a", 0, 1, 1, ["TEMPERATURE"]), ("b", 0, 1, 0, ["TEMPERATURE", "VIBRATION"])]


def test_inspections_see_only_earlier_readings(spark):
    r = readings(spark, [(0, "s", "a", "PRESSURE", 1), (5, "s", "a", "PRESSURE", 3), (6, "s", "a", "PRESSURE", NAN),
                         (10, "s", "a", "PRESSURE", 9), (1, "t", "a", "PRESSURE", 9)])
    inspected = spark.createDataFrame([(1, "S", at(10), True), (2, "s", at(0), None), (3, "s", at(11), False)],
                                      "inspection_id long, sensor_id string, inspected_at timestamp, faulty boolean")
    found = {x.inspection_id: x for x in sensors.inspection_context(inspected, r).collect()}
    assert (found[1].n_readings, found[1].n_nan, found[1].avg_value, found[1].n_distinct_values) == (3, 1, 2.0, 2)
    assert found[1].stddev_value == pytest.approx(2 ** 0.5)
    assert (found[2].n_readings, found[2].avg_value, found[2].last_event_time) == (0, None, None)
    assert found[3].n_readings == 4


def test_spikes_and_drift(spark):
    r = readings(spark, [(60 * k, "s", "a", "PRESSURE", 1000 if k == 30 else k % 2) for k in range(40)]
                 + [(60 * k, "t", "a", "PRESSURE", 2 * k + 1) for k in range(5)])
    assert [(x.sensor_id, x.offset) for x in sensors.spike_readings(r).collect()] == [("s", 30)]
    assert {x.sensor_id: x.slope_per_min for x in sensors.sensor_drift(r).collect()}["t"] == pytest.approx(2.0)


def test_drift_names_the_most_frequent_type(spark):
    r = readings(spark, [(0, "s", "a", "VIBRATION", 1), (60, "s", "a", "PRESSURE", 2), (120, "s", "a", "PRESSURE", NAN),
                         (120, "s", "a", "VIBRATION", 3), (180, "s", "a", "PRESSURE", 4), (0, "t", "a", "PRESSURE", 1)])
    assert [(x.sensor_id, x.sensor_type, x.n_readings) for x in sensors.sensor_drift(r).collect()] == [
        ("s", "PRESSURE", 4)]


def test_profile_of_a_type(spark):
    r = readings(spark, [(0, "s", "a", "PRESSURE", 1), (1, "t", "a", "PRESSURE", 3), (2, "t", "a", "PRESSURE", NAN),
                         (3, "u", "a", "VIBRATION", NAN)])
    assert rows_of(sensors.type_value_profile(r)) == [
        ("PRESSURE", 3, 1, 2, 1.0, 3.0, 2.0, pytest.approx(2**0.5)), ("VIBRATION", 1, 1, 1, None, None, None, None)]


def test_machine_report(spark):
    r = readings(spark, [(0, "s", "a", "TEMPERATURE", 99), (1, "t", "a", "TEMPERATURE", 97), (10, "s", "a", "TEMPERATURE", 99),
                         (30, "p", "a", "PRESSURE", 30), (0, "v", "b", "VIBRATION", 1)])
    assert rows_of(report.machine_report(r)) == [
        ("a", 4, 3, 3, 1, 1, True, 80.0, 90.0, "GOOD"), ("b", 1, 1, 1, 0, 0, False, 100.0, 100.0, "EXCELLENT")]


# --- metric samples ---------------------------------------------------------------

def test_sample_store_reads_only_the_hours_of_its_range(spark, small_dir, tmp_path):
    export, path = tables.series_samples(spark, small_dir), str(tmp_path / "samples")
    for _ in range(2):
        stores.load_samples(series.sample_dedup(export), path)
    store = stores.read_samples(spark, path)
    hours = stores.stored_hours(store).collect()
    assert sum(r.n_samples for r in hours) == series.sample_dedup(export).count() == store.count()
    assert all(r.hour_ms <= r.first_ts_ms <= r.last_ts_ms < r.hour_ms + stores.HOUR_MS for r in hours)
    recent = stores.recent_machine_trends(store).fillna(-1.0)
    assert sorted(map(tuple, recent.collect())) == sorted(map(tuple, series.recent_machine_trends(export).fillna(-1.0).collect()))
    assert len(stores.recent_hours(store).inputFiles()) <= len(store.inputFiles())
    seen = [r[0] for r in stores.recent_hours(store).select("hour_ms").distinct().collect()]
    assert len(seen) <= 2
