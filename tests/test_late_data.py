"""Partitions read at different speeds, late readings, and the repair of what they change."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from plantwatch.operators import averages, health, ingest
from plantwatch.sources import history, tables
from plantwatch.streaming.alignment import PartitionGate
from plantwatch.streaming.job import TABLE_SCHEMAS


def rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    records = tables.sensor_records(spark, small_dir)
    readings, late = ingest.ingest_readings(records), ingest.late_reading_audit(records).cache()
    slowest = records.groupBy("partition").agg(F.max("timestamp").alias("t")).agg(F.min("t")).first()[0]
    counted = readings.join(late, ["partition", "offset"], "left_anti")
    return {"readings": readings, "late": late, "counted": counted, "closed": slowest - timedelta(seconds=5)}


def test_a_window_is_averaged_once_when_the_slowest_partition_has_passed_it(spark, tmp_path):
    noon = datetime(2026, 5, 4, 12, tzinfo=timezone.utc)
    gate = PartitionGate(spark, str(tmp_path), partitions=2)

    def deliver(batch_id, *found):
        gate.deliver(spark.createDataFrame(
            [(partition, offset, noon + timedelta(seconds=second), None, "s", "m", "PRESSURE", value, None)
             for partition, offset, second, value in found],
            "partition int, offset long, event_time timestamp, reason string, sensor_id string, machine_id string, "
            "sensor_type string, value double, reading_ts timestamp_ntz"), batch_id)

    def closed(table, *columns):
        rows = spark.read.schema(TABLE_SCHEMAS[table]).parquet(gate.table(table))
        found = rows.select(F.unix_seconds("window_start").alias("s"), *columns).collect()
        return sorted((r.s - int(noon.timestamp()), *r[1:]) for r in found)

    deliver(0, (0, 0, 1, 10.0), (0, 1, 50, 1.0), (1, 0, 2, 20.0))
    assert closed("averages", "avg_value", "n_readings") == []
    deliver(1, (1, 1, 9, 60.0), (1, 2, 36, 5.0))
    for _ in range(2):  # a batch may be repeated
        deliver(2, (1, 3, 5, 7.0), (1, 4, 70, 2.0))
    assert closed("averages", "avg_value", "n_readings") == [(0, 30.0, 3), (30, 5.0, 1)]
    assert closed("health", "n_metrics") == [(0, 1)]
    gate.close()
    assert closed("averages", "avg_value", "n_readings") == [(0, 30.0, 3), (30, 5.0, 1), (50, 1.0, 1), (70, 2.0, 1)]
    assert closed("health", "n_metrics") == [(0, 1), (30, 2), (60, 1)]


SCORES = "machine_id string, window_start timestamp, window_end timestamp, score double, status string, n_metrics long"


def scores(spark, *found):
    start = datetime(2026, 5, 4, tzinfo=timezone.utc)
    return spark.createDataFrame([
        (machine, start + timedelta(days=day), start + timedelta(days=day, seconds=30), score, "GOOD", 3)
        for machine, day, score in found], SCORES)


def test_a_merge_writes_only_the_dates_that_change(spark, tmp_path):
    path = str(tmp_path / "history")
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "history").glob("date=*/*.parquet")}
    assert history.merge_scores(scores(spark, ("a", 0, 90.0), ("a", 1, 80.0), ("b", 1, 70.0)), path).count() == 3
    first = files()
    changed = history.merge_scores(scores(spark, ("a", 0, 90.0), ("a", 1, 60.0)), path).collect()
    assert [(r.machine_id, r.old_score, r.score) for r in changed] == [("a", 80.0, 60.0)]
    assert files()["date=2026-05-04"] == first["date=2026-05-04"] and files()["date=2026-05-05"] != first["date=2026-05-05"]
    assert rows(history.read_history(spark, path), "machine_id", "score") == [("a", "60.0"), ("a", "90.0"), ("b", "70.0")]


def test_machine_status_ignores_the_order_and_repeats_of_batches(spark, tmp_path):
    batches = [scores(spark, ("a", 0, 90.0), ("b", 0, 50.0)), scores(spark, ("a", 2, 70.0), ("a", 1, 80.0)),
               scores(spark, ("c", 1, 10.0))]
    for run, order in enumerate([(0, 1, 2, 1, 0), (2, 1, 0, 2)]):
        for i in order:
            status = history.merge_status(batches[i], str(tmp_path / f"history{run}"), str(tmp_path / f"status{run}"))
        found = sorted((r.machine_id, r.window_start.day, r.score, r.first_window_start.day, r.n_windows)
                       for r in status.collect())
        assert found == [("a", 6, 70.0, 4, 3), ("b", 4, 50.0, 4, 1), ("c", 5, 10.0, 5, 1)]
