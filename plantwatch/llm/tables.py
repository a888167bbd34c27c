"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared work folder and read from there."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def labelled(labels: DataFrame, column: str, held_out, limit: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most about ``limit`` labelled rows that are not held out.

    Beyond the limit, the rows kept are a seeded random sample, the same on every run.
    """
    rows = labels.filter(~held_out & F.col(column).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(column).cast("double").alias("label"))
    part = int(1_000_000 * min(1.0, limit / max(1, rows.count())))
    return rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("examples")), F.lit(1_000_000)) < part)


def crc_fold(folds: int):
    """The CRC-32 of the id's decimal text modulo ``folds``; null ids belong to no fold."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(-1))
