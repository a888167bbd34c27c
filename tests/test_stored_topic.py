"""Stored topics: appends, copies with more partitions, and streams that resume.  All records are made up."""

from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from plantwatch.schemas import RAW_RECORD
from plantwatch.sources import stored_topic as S
from plantwatch.sources import tables

AT = datetime(2026, 5, 4, tzinfo=timezone.utc)


def records(spark, first, last):
    rows = [(f"k{i % 5}".encode() if i % 7 else None, str(i).encode(), "t", i % 3, i, AT, 0) for i in range(first, last)]
    return spark.createDataFrame(rows, RAW_RECORD)


def test_a_stream_starts_from_the_latest_offsets_and_resumes(spark, tmp_path):
    path = str(tmp_path / "topic")

    def run(name, starting):
        query = S.stream_stored_topic(spark, path, starting).writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / f"{name}-checkpoint")).trigger(availableNow=True).start(str(tmp_path / name))
        query.awaitTermination()
        return sorted(int(r.value) for r in spark.read.schema(RAW_RECORD).parquet(str(tmp_path / name)).collect())

    assert S.append_records(records(spark, 0, 50), path, 0, ["offset"])
    assert not S.append_records(records(spark, 0, 50), path, 0, ["offset"])
    assert run("all", "earliest") == list(range(50))
    assert run("new", "latest") == []
    S.append_records(records(spark, 50, 80), path, 1, ["offset"])
    assert run("all", "earliest") == list(range(80))
    assert run("new", "latest") == list(range(50, 80))
    assert S.end_offsets(path) == {"0": 27, "1": 27, "2": 26}


def test_a_copy_keeps_keys_together_and_in_order(spark, small_dir, tmp_path, monkeypatch):
    source = tables.sensor_records(spark, small_dir)
    path, append, calls = str(tmp_path / "copy"), S.append_records, []

    def stops(*arguments):
        calls.append(arguments)
        if len(calls) == 3:
            raise OSError("stopped for the test")
        return append(*arguments)

    monkeypatch.setattr(S, "append_records", stops)
    try:
        S.copy_topic(source, path, 8)
    except OSError:
        pass
    found = S.copy_topic(source, path, 8)
    assert found.count() == source.count()
    same = ["source_partition", "source_offset", "key", "value", "timestamp"]
    assert found.select(*same).exceptAll(source.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *same[2:])).count() == 0
    offsets, places, order = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in found.select("partition", "offset", *same[:3]).orderBy("partition", "offset").collect():
        offsets[r.partition].append(r.offset)
        if r.key is not None:
            places[bytes(r.key)].add(r.partition)
            order[bytes(r.key), r.source_partition].append(r.source_offset)
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(len(found) == 1 for found in places.values())
    assert all(found == sorted(found) for found in order.values())


def test_the_job_script_reads_a_stored_topic(spark, small_dir, tmp_path):
    import monitor

    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    source = tables.sensor_records(spark, small_dir)
    S.append_records(source.drop("topic", "timestampType").withColumnRenamed("offset", "old"), topic, 0, ["old"])
    partitions = source.select("partition").distinct().count()
    monitor.main(["--root", root, "--stored-topic", topic, "--starting-offsets", "earliest", "--once", "--quiet",
                  "--partitions", str(partitions)])
    stored = spark.read.parquet(f"{root}/tables/classified")
    assert stored.count() == source.count()
    assert spark.read.parquet(f"{root}/tables/averages").count() > 0
    assert S.read_records(spark, f"{root}/alert_topic").count() == spark.read.parquet(f"{root}/tables/alerts").count()
