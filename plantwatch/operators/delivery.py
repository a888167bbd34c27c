"""Readings lost or repeated between their producers and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_PER_CELL = 1 << 16


def delivery_audit(records: DataFrame, producers: DataFrame, cell: int = NUMBERS_PER_CELL) -> DataFrame:
    """Per producer: its records, repeats, lost readings and the gaps that these leave.

    A producer numbers its readings from 0; ``producers`` has the number of each
    topic record.  Gaps are found within cells of ``cell`` numbers, and only
    the ends of cells are compared per producer, so one that sends most of
    the topic is spread over many tasks.  Of equally long gaps the first is reported.
    """
    place = ["topic", "partition", "offset"]
    numbered = producers.where(F.col("producer_id").isNotNull() & (F.col("producer_seq") >= 0))
    sent = numbered.join(records.select("topic", F.col("partition").cast("long"), "offset", "timestamp"), place)
    numbers = sent.groupBy("producer_id", "producer_seq").agg(
        F.count(F.lit(1)).alias("_records"), F.min("timestamp").alias("_at"))

    def gap(before, number, at):
        return F.when(number - before > 1, F.struct(
            (number - before - 1).alias("length"), (-before - 1).alias("minus_from"), at.alias("end_at")))

    number = F.col("producer_seq")
    in_cell = Window.partitionBy("producer_id", "_cell").orderBy("producer_seq")
    cells = numbers.withColumn("_cell", F.floor(number / F.lit(cell))).withColumn(
        "_gap", gap(F.lag(number).over(in_cell), number, F.col("_at"))
    ).groupBy("producer_id", "_cell").agg(
        F.sum("_records").alias("_records"), F.count(F.lit(1)).alias("_numbers"), F.count("_gap").alias("_gaps"),
        F.max("_gap").alias("_longest"), F.min(number).alias("_first"), F.max(number).alias("_last"),
        F.min_by("_at", number).alias("_first_at"))
    before = F.coalesce(F.lag("_last").over(Window.partitionBy("producer_id").orderBy("_cell")), F.lit(-1))
    longest = F.col("_all.length")
    return cells.withColumn("_border", gap(before, F.col("_first"), F.col("_first_at"))).groupBy("producer_id").agg(
        F.sum("_records").alias("n_records"),
        (F.sum("_records") - F.sum("_numbers")).alias("n_repeats"),
        (F.max("_last") + 1 - F.sum("_numbers")).alias("n_lost"),
        (F.sum("_gaps") + F.count("_border")).alias("n_gaps"),
        F.max(F.greatest("_longest", "_border")).alias("_all"),
    ).select("producer_id", "n_records", "n_repeats", "n_lost", "n_gaps",
             F.coalesce(longest, F.lit(0)).alias("longest_gap"), (-F.col("_all.minus_from")).alias("gap_from"),
             F.col("_all.end_at").alias("gap_end_at"))
