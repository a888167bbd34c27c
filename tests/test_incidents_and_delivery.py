"""Averages by hashing, incidents, delivery audits and the backfilled history, on
small made-up rows and against plain Python versions."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from plantwatch.operators import averages, delivery, health, incidents
from plantwatch.plans import monitoring
from plantwatch.schemas import READINGS
from plantwatch.sources import stores
from tests.test_reports import NAN, T0, at, rows_of


def test_stored_readings_are_averaged_without_sorting_them(spark, small_dir):
    readings = monitoring.readings(spark, small_dir)
    found = averages.window_averages(readings)
    one_step = averages.window_averages(readings, order_cols=[*averages.DEFAULT_ORDER, "sensor_id"])
    assert found.count() > 0 and found.exceptAll(one_step).isEmpty() and one_step.exceptAll(found).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("Exchange hashpartitioning")[-1]


def test_the_earliest_reading_names_the_sensor(spark):
    pick, rows = random.Random(5), []
    for i in range(300):
        place = (at(pick.choice([0, 0.000001, 9.999999])), pick.choice([0, 1, 2**31 - 1]), pick.choice([i, 2**63 - 1 - i]))
        rows.append((place[1], place[2], f"s{i}", f"m{i % 40}", "PRESSURE", 1.0, datetime(2026, 5, 4, 9), place[0]))
    first = {}
    for r in rows:
        first[r[3]] = min(first.get(r[3], (at(99),)), (r[7], r[0], r[1], r[2]))
    found = averages.window_averages(spark.createDataFrame(rows, READINGS)).collect()
    assert {r.machine_id: r.sensor_id for r in found} == {m: v[3] for m, v in first.items()}


def test_trouble_that_touches_is_one_incident(spark):
    episodes = spark.createDataFrame(
        [("a", at(0), at(20)), ("a", at(60), at(70)), ("a", at(100), None), ("c", at(0), at(10)), ("c", at(0), at(40))],
        "machine_id string, opened_at timestamp, closed_at timestamp")
    scores = spark.createDataFrame(
        [("a", at(s), at(s + 30), x) for s, x in [(0, 50.0), (30, 40.0), (120, 59.9), (600, 100.0)]]
        + [("b", at(0), at(30), 60.0), ("c", at(60), at(90), 10.0)],
        "machine_id string, window_start timestamp, window_end timestamp, score double")
    assert rows_of(incidents.machine_incidents(episodes, scores)) == [
        ("a", 0, 70, 2, 2, 40.0), ("a", 100, None, 1, 1, 59.9), ("c", 0, 40, 2, 0, None), ("c", 60, 90, 0, 1, 10.0)]
    assert incidents.machine_incidents(episodes.limit(0), scores.limit(0)).isEmpty()


def test_delivery_audit_equals_a_count_of_all_numbers(spark):
    pick, records, producers, sent = random.Random(6), [], [], {}
    for offset in range(400):
        producer, number = pick.choice([1, 2, 2, 2, 3, None]), pick.choice([None, -1, *range(3, 90)])
        records.append(("t", offset % 3, offset, at(pick.randrange(1000))))
        producers.append(("t", offset % 3, offset, producer, number))
        if producer and number is not None and number >= 0:
            sent.setdefault(producer, {}).setdefault(number, []).append(records[-1][3])
    producers += [("t", 9, 0, 1, 500), ("other", 0, 0, 1, 500)]  # no such records
    expected = []
    for producer, numbers in sent.items():
        gaps, run = [], 0
        for n in range(max(numbers) + 1):
            if n not in numbers:
                run += 1
            elif run:
                gaps.append((-run, n - run, min(numbers[n])))
                run = 0
        longest = min(gaps) if gaps else (0, None, None)
        total = sum(map(len, numbers.values()))
        expected.append((producer, total, total - len(numbers), -sum(g[0] for g in gaps), len(gaps), -longest[0],
                         longest[1], longest[2] and (longest[2] - T0).total_seconds()))
    records = spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp")
    producers = spark.createDataFrame(
        producers, "topic string, partition long, offset long, producer_id long, producer_seq long")
    for cell in (1, 7, 1 << 16):
        assert rows_of(delivery.delivery_audit(records, producers, cell)) == sorted(expected, key=str)


def test_backfill_adds_only_missing_windows(spark, tmp_path):
    ms = lambda second: int(T0.timestamp() * 1000) + second * 1000
    sample = lambda machine, kind, second, value, metric="sensor_stats": (
        metric, {k: v for k, v in (("machineId", machine), ("metricType", kind)) if v}, float(value), ms(second))
    samples = spark.createDataFrame([
        sample("A", "TEMPERATURE", 0, 96), sample("a", "PRESSURE", 29, 50), sample("a", "HUMIDITY", 5, 500),
        sample("a", "TEMPERATURE", 30, NAN), sample("b", "VIBRATION", 0, 2501), sample("b", None, 0, 1),
        sample(None, "PRESSURE", 0, 99), sample("b", "PRESSURE", 60, 99, "other")],
        "metric string, labels map<string,string>, value double, ts_ms long")
    log = spark.createDataFrame([("B", at(0), 12.0, "CRITICAL", None, at(40)), ("a", at(-86400), 1.0, "CRITICAL", 1, at(0))],
                                "machine_id string, window_start timestamp, score double, status string, "
                                "n_metrics long, written_at timestamp")
    root = str(tmp_path / "history")
    stores.store_history(log, root)
    scores = health.scores_from_samples(samples)
    assert rows_of(stores.add_missing_scores(scores, root)) == [("a", 0, 82.0, "GOOD", 3), ("a", 30, 100.0, "EXCELLENT", 1)]
    assert stores.add_missing_scores(scores, root).isEmpty()
    assert stores.add_missing_scores(scores.limit(0), root).isEmpty()
    history = spark.read.parquet(stores.newest_version(spark, root))
    assert history.count() == 4 and log.exceptAll(history.select(log.columns)).isEmpty()
    assert history.where(F.col("date") != F.to_date("window_start")).isEmpty()
