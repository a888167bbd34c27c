"""Topic-level traffic: throughput per partition and the keys that dominate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.timecols import floor_time


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records, value bytes and distinct keys per partition and record minute."""
    return records.groupBy("partition", floor_time(F.col("timestamp"), "1 minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("n_bytes"),
        F.count_distinct("key").alias("n_keys"),
    )


def _key_text():
    return F.make_valid_utf8(F.col("key").cast("string"))


def hot_key_report(records: DataFrame, k: int = 10) -> DataFrame:
    """The k keys carrying the most records, with their share of all records.

    Counting is a partial/final aggregate; the final ordering keeps a bounded
    top-k per task.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    counts = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n_records")) \
        .withColumn("key_text", _key_text())
    order = [F.col("n_records").desc(), F.col("key_text").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "key_text", "n_records", (F.col("n_records") / total).alias("share"))


def heavy_hitter_keys(records: DataFrame, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all records.

    A frequent-items sketch (bounded to about 1/support counters per task)
    proposes candidates; a broadcast semi-join then counts only those
    candidates exactly, and the ones reaching the support are reported.
    """
    keyed = records.select(F.hex("key").alias("key_hex"))
    total = records.select(F.count(F.lit(1))).scalar()
    candidates = keyed.where(F.col("key_hex").isNotNull()).freqItems(["key_hex"], support / 2) \
        .select(F.explode("key_hex_freqItems").alias("key_hex"))
    counted = keyed.join(F.broadcast(candidates), "key_hex", "left_semi").groupBy("key_hex") \
        .agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(support) * total).select(
        F.make_valid_utf8(F.unhex("key_hex").cast("string")).alias("key_text"),
        F.col("n").cast("double").alias("est_records"))
