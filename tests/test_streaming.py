"""Streaming runs agree with the batch operators on closed windows."""

import json
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantwatch.operators import averages, health, ingest
from plantwatch.session import shuffle_partitions
from plantwatch.sources import tables
from plantwatch.sources.stored_topic import read_records
from plantwatch.streaming.pipeline import use_rocksdb_state


@pytest.fixture(scope="module")
def batch(spark, small_dir):
    readings = ingest.ingest_readings(tables.sensor_records(spark, small_dir))
    avg = averages.window_averages(readings).cache()
    w = readings.agg(F.max("event_time")).first()[0] - timedelta(seconds=5)
    return {"readings": readings, "averages": avg, "W": w}


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


GOOD = ('{{"sensorId":"00000000-0000-0000-0001-000000000001","machineId":"00000000-0000-0000-0000-000000000001",'
        '"type":"{t}","value":{v},"timestamp":"2025-01-01T03:00:{s:02d}"}}')


def test_state_rows_are_written_without_counting_them(spark, tmp_path):
    """A store that counts its rows looks up every key before writing it."""
    query = spark.readStream.format("rate").load().groupBy("value").count().writeStream.format("noop").outputMode("update") \
        .option("checkpointLocation", str(tmp_path))
    use_rocksdb_state(spark)
    with shuffle_partitions(spark, 1):
        running = query.trigger(processingTime="1 second").start()
    try:
        for _ in range(60):
            done = [p.stateOperators[0] for p in running.recentProgress if p.stateOperators]
            if any(s.numRowsUpdated for s in done):
                break
            running.awaitTermination(1)
    finally:
        running.stop()
    assert any(s.numRowsUpdated for s in done) and not any(s.numRowsTotal for s in done)
