"""A topic kept as files: appended in segments, read by partition and offset.

It serves where no broker is at hand: copies and backups of a topic, replays and
tests.  Below the topic's folder, ``records/segment=.../partition=...`` holds
Parquet files, and ``index`` one small file for each finished segment with the
offsets of its partitions.  Readers see finished segments only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from plantwatch.schemas import RAW_RECORD
from plantwatch.session import new_work_dir, path_exists, write_text

_COLUMNS = [field.name for field in RAW_RECORD]
_TASK_ROWS = (1 << 33) - 1


def _index(path: str) -> dict[str, dict[str, list[int]]]:
    """For each finished segment: the first and the next offset of each partition."""
    from pyarrow import fs

    files, folder = fs.FileSystem.from_uri(f"{path}/index")
    found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    out = {}
    for info in sorted(found, key=lambda info: info.base_name):
        if info.base_name.endswith(".json") and not info.base_name.startswith("."):
            with files.open_input_stream(info.path) as file:
                out[info.base_name[:-5]] = json.loads(file.read())
    return out


def end_offsets(path: str) -> dict[str, int]:
    """The next offset of each partition that has records."""
    ends: dict[str, int] = {}
    for partitions in _index(path).values():
        for partition, (_, end) in partitions.items():
            ends[partition] = max(end, ends.get(partition, 0))
    return ends


def partition_of_key(key: Column, offset: Column, n_partitions: int) -> Column:
    """Equal keys share a partition; records without a key are dealt by their old offset."""
    return F.pmod(F.when(key.isNull(), offset).otherwise(F.xxhash64(key)), F.lit(n_partitions)).cast("int")


def append_records(records: DataFrame, path: str, segment: int, order: list[str], topic: str = "stored") -> bool:
    """Append ``partition``, ``key``, ``value`` and ``timestamp`` as one segment; false if it exists already.

    Records of a partition get the next offsets in the order of the columns
    ``order``; other columns are stored beside them.  An append that stopped
    midway can be repeated: what it left is written over.
    """
    spark, name = records.sparkSession, f"{segment:012d}"
    if path_exists(spark, f"{path}/index/{name}.json"):
        return False
    keys = ["partition", *order]
    row = F.monotonically_increasing_id()
    work = f"{new_work_dir(spark, 'topic')}/sorted"
    records.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_task"), row.bitwiseAND(F.lit(_TASK_ROWS)).alias("_row")).write.parquet(work)
    placed = spark.read.parquet(work)
    # A partition may fill many tasks; how many rows each had tells where the next one goes on.
    tasks = placed.groupBy("partition", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ends = spark.createDataFrame([(int(p), end) for p, end in end_offsets(path).items()], "partition int, _end long")
    starts = tasks.join(ends, "partition", "left").select(
        "partition", "_task", "_first", "_n",
        (F.coalesce("_end", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_start"))
    folder = f"{path}/records/segment={name}"
    placed.join(starts, ["partition", "_task"]).withColumns({
        "offset": F.col("_start") + F.col("_row") - F.col("_first"), "topic": F.lit(topic), "timestampType": F.lit(0),
    }).drop("_task", "_row", "_first", "_n", "_start").write.mode("overwrite").partitionBy("partition").parquet(folder)
    spans = starts.groupBy("partition").agg(F.min("_start").alias("a"), F.max(F.col("_start") + F.col("_n")).alias("b"))
    index = {str(r.partition): [r.a, r.b] for r in spans.collect()}  # one row per partition of the topic
    write_text(spark, f"{path}/index/{name}.json", json.dumps(index))
    return True


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the finished segments."""
    folders = [f"{path}/records/segment={name}" for name, partitions in _index(path).items() if partitions]
    if not folders:
        return spark.createDataFrame([], RAW_RECORD)
    return spark.read.option("basePath", f"{path}/records").parquet(*folders).drop("segment")


@dataclass
class _Stretch(InputPartition):
    """Records ``start`` to ``end`` of one partition, within one segment."""

    folder: str
    partition: int
    start: int
    end: int


class _TopicReader(DataSourceStreamReader):
    def __init__(self, path: str, starting: str):
        self.path, self.starting = path.rstrip("/"), starting

    def initialOffset(self) -> dict:
        return end_offsets(self.path) if self.starting == "latest" else {}

    def latestOffset(self) -> dict:
        return end_offsets(self.path)

    def partitions(self, start: dict, end: dict) -> list[_Stretch]:
        out = []
        for segment, partitions in _index(self.path).items():
            for partition, (first, last) in partitions.items():
                a, b = max(first, start.get(partition, 0)), min(last, end.get(partition, 0))
                if a < b:
                    folder = f"{self.path}/records/segment={segment}/partition={partition}"
                    out.append(_Stretch(folder, int(partition), a, b))
        return out

    def read(self, partition: _Stretch) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        from pyarrow import dataset, fs
        from pyspark.sql.pandas.types import to_arrow_schema

        files, folder = fs.FileSystem.from_uri(partition.folder)
        offset, schema = pc.field("offset"), to_arrow_schema(RAW_RECORD)
        found = dataset.dataset(folder, filesystem=files, format="parquet").scanner(
            columns=[name for name in _COLUMNS if name != "partition"],
            filter=(offset >= partition.start) & (offset < partition.end))
        for batch in found.to_batches():
            if len(batch):
                number = pa.array([partition.partition] * len(batch), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [number if name == "partition" else batch[name].cast(schema.field(name).type) for name in _COLUMNS],
                    schema=schema)


class StoredTopic(DataSource):
    """``spark.readStream.format("stored_topic")`` with the options ``path`` and ``startingOffsets``.

    A new query starts from the ``latest`` offsets unless that option is
    ``earliest``; a restarted one goes on where its checkpoint ends.
    """

    @classmethod
    def name(cls) -> str:
        return "stored_topic"

    def schema(self):
        return RAW_RECORD

    def streamReader(self, schema) -> _TopicReader:
        return _TopicReader(self.options["path"], self.options.get("startingOffsets", "latest"))


def stream_stored_topic(spark: SparkSession, path: str, starting_offsets: str = "latest") -> DataFrame:
    """The topic as a stream of raw records."""
    spark.dataSource.register(StoredTopic)
    return spark.readStream.format("stored_topic").option("path", path).option(
        "startingOffsets", starting_offsets).load()


def topic_sink(path: str, n_partitions: int = 8):
    """A function that publishes each micro-batch of keyed records (``key``, ``value``, ``timestamp``) once."""
    def publish(records: DataFrame, batch_id: int) -> None:
        part = partition_of_key(F.col("key"), F.lit(0), n_partitions)
        append_records(records.withColumn("partition", part), path, batch_id, ["timestamp", "key", "value"])

    return publish


def copy_topic(records: DataFrame, path: str, n_partitions: int, n_segments: int = 4) -> DataFrame:
    """Copy a topic into a stored one with ``n_partitions`` partitions and return its records.

    Records with equal keys share a partition and keep their order.  The copy is
    made in stretches of the old offsets; one that stopped goes on with the first
    stretch that isn't finished.
    """
    spark = records.sparkSession
    last = records.agg(F.max("offset")).first()[0]
    step = ((last or 0) // n_segments) + 1
    moved = records.select(
        partition_of_key(F.col("key"), F.col("offset"), n_partitions).alias("partition"), "key", "value", "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    for segment in range(n_segments if last is not None else 0):
        stretch = moved.where(F.floor(F.col("source_offset") / step) == segment)
        append_records(stretch, path, segment, ["source_partition", "source_offset"])
    return read_records(spark, path)
