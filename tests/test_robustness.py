"""Extreme but valid input, strict parsing, and the continuous job."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from plantwatch.functions.stats import exact_mean
from plantwatch.functions.validation import NUMBER_TEXT_PATTERN, TIME_PATTERN, UUID_PATTERN
from plantwatch.operators.alert_topic import parse_alert_records
from plantwatch.operators.series import aligned_series, machine_trends, recent_machine_trends
from plantwatch.sources import tables
from plantwatch.streaming.job import JobOptions, JobPaths, MonitoringJob

ID = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_mean_of_huge_values(spark):
    values = spark.createDataFrame([(9e19,)] * 3 + [(8e19,)], "value double")
    assert values.agg(exact_mean(F.col("value"))).first()[0] == pytest.approx(8.75e19)


def test_mean_at_the_threshold_is_exact_under_any_partitioning(spark):
    values = spark.createDataFrame([(94.9,), (95.1,), (94.7,), (95.3,)], "value double")
    for n in (1, 2, 4):
        assert values.repartition(n).agg(exact_mean(F.col("value"))).first()[0] == 95.0


@pytest.mark.parametrize("pattern, text", [
    (UUID_PATTERN, ID), (NUMBER_TEXT_PATTERN, "41.2"), (TIME_PATTERN, "2026-05-04T06:00:01")])
def test_text_forms_do_not_allow_a_final_newline(spark, pattern, text):
    found = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(F.col("t").rlike(pattern)).collect()
    assert [row[0] for row in found] == [True, False]


def test_alert_value_must_be_one_object_of_valid_text(spark):
    # Made-up alert, whole and damaged in ways a consumer may meet.
    good = json.dumps({"machineId": ID, "sensorId": ID, "type": "TEMPERATURE", "temperatureValue": 96.5,
                       "isAlertState": True, "message": 'said "{hot}" \\ 96.5'}).encode()
    values = [good, b" " + good + b"\n", good + b" x", good + good, good.replace(b"said", b"\xff"), b"", None]
    rows = [(b"k", v, "t", 0, i, dt.datetime(2026, 5, 4), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    found = {r["offset"]: r["readable"] for r in parse_alert_records(records).collect()}
    assert found == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_recent_trends_equal_the_end_of_all_trends(spark, small_dir):
    samples = tables.series_samples(spark, small_dir)
    recent = {tuple(r) for r in recent_machine_trends(samples).fillna(-1.0).collect()}
    latest = max(r[2] for r in recent)
    every = machine_trends(aligned_series(samples)).where(F.col("t_ms") >= latest - 30 * 60_000).fillna(-1.0)
    assert recent == {tuple(r) for r in every.collect() if r["t_ms"] <= latest}


def test_job_starts_on_a_source_that_never_pauses(spark, tmp_path):
    endless = lambda: spark.readStream.format("rate").option("rowsPerSecond", 50).load().select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("string").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("value").alias("offset"), "timestamp",
        F.lit(0).alias("timestampType"))
    job = MonitoringJob(spark, endless, JobPaths(str(tmp_path)), JobOptions(print_lines=False))
    began, queries = time.time(), job.start()
    try:
        assert time.time() - began < 60
        assert len(queries) == 8 and all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
