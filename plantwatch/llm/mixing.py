"""Mix sources to target weights without repeating any of them too often.

Targets come from capped water-filling: every source gets its weighted share
of the mix, a source stops at ``epochs`` times its size, and what it cannot
take goes to the others by weight until no source is above its cap.  Each
document is then taken a whole number of times, and a seeded part of each
source once more, so that the source reaches its target.

All steps are DataFrame operations.  Sizes are summed per source and hash cell
before anything is ordered, so a source with most of the rows needs no task
that sees all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.tables import stored

_WORD = r"[^\x20\x09-\x0D]+"
_CELLS = 4096
_SMALL = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _by_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of ``table``, which has one row per source; a null source matches itself."""
    table = table.withColumnRenamed("source", "_source")
    return rows.join(table, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """One row per source: its size and the words the mix should take from it.

    ``sizes`` has ``source`` and ``size``.  Sources are ordered by code point,
    null last, and use ``weights`` in turn.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(by_name) - 1) % len(weights)]
    # Water rises evenly by weight, so sources reach their caps in order of cap by weight.
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", turn.alias("weight"), (F.col("source_size") * float(epochs)).alias("cap"))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
        .withColumn("level", F.try_divide(
            F.col("wanted") - F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"),
            F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))))
        .withColumn("full", F.col("level") >= F.col("fill"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("fill", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def _rank(seed: int) -> Column:
    """A seeded random number of each document, 0 to 2**40 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 24)


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How the mix takes documents, one row per source.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Every document is taken
    ``whole`` times; those ranked before ``last_rank`` once more; and those at
    ``last_rank`` for the part ``last_part`` of their words.
    """
    cell = F.shiftright(_rank(seed), 28).cast("int")
    ranked = sizes.select("source", "size", _rank(seed).alias("rank"), cell.alias("cell"))
    targets = (
        source_targets(sizes, weights, share, epochs)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
        .withColumn("extra", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    )

    def crossing(rows: DataFrame, key: str) -> DataFrame:
        """The cell or rank in which the running size of each source reaches what is wanted."""
        order = Window.partitionBy("source").orderBy(key)
        return (rows.groupBy("source", key).agg(F.sum("size").alias("here"), F.max("left").alias("left"))
                .withColumn("before", F.sum("here").over(order) - F.col("here"))
                .filter((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("here")))
                .select("source", key, (F.col("left") - F.col("before")).alias("left"), "here"))

    cells = ranked.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    cut = crossing(_by_source(cells, targets.select("source", F.col("extra").alias("left"))), "cell")
    cut = cut.select("source", F.col("cell").alias("cut_cell"), "left")
    last = _by_source(ranked, cut).filter("cell = cut_cell")
    last = crossing(last, "rank").select(
        "source", F.col("rank").alias("last_rank"), (F.col("left") / F.col("here")).alias("last_part"))
    return _by_source(targets, last, "left").select(
        "source", "source_size", "target", "whole",
        F.coalesce("last_rank", F.lit(-1)).alias("last_rank"), F.coalesce("last_part", F.lit(0.0)).alias("last_part"))


def with_taken(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``doc_id``, ``source`` and ``size``."""
    plan = stored(plan, "mixing-plan")
    plan = F.broadcast(plan) if plan.count() <= _SMALL else plan  # one row per source
    rank, size = _rank(seed), F.col("size")
    more = (F.when(rank < F.col("last_rank"), size)
            .when(rank == F.col("last_rank"), F.round(size * F.col("last_part")).cast("long")).otherwise(0))
    return (_by_source(docs, plan)
            .withColumn("taken", F.col("whole") * size + more)
            .drop("whole", "last_rank", "last_part"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: documents repeated, and at most one per source cut, to meet the targets.

    Returns the columns of ``docs`` (``doc_id``, ``text`` and ``source`` among
    them), one row for each time a document is taken.  A document taken in
    part keeps its first words, joined by single spaces.  Texts without words
    are never taken.  Rows that share a ``doc_id`` are taken alike.
    """
    own = F.struct(*docs.columns).alias("_row")
    rows = docs.select(own, "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(rows.select("doc_id", "source", "size"), "mixing-sizes")
    taken = with_taken(rows, mixing_plan(sizes, weights, share, epochs, seed), seed)
    times = F.ceil(F.try_divide("taken", "size")).cast("int")
    taken = taken.filter("taken > 0").withColumn("_turn", F.explode(F.sequence(F.lit(1), times)))
    left = (F.col("taken") - (F.col("_turn") - 1) * F.col("size")).cast("int")
    start = F.array_join(F.slice(F.regexp_extract_all("_row.text", F.lit(_WORD), F.lit(0)), F.lit(1), left), " ")
    text = F.when(left >= F.col("size"), F.col("_row.text")).otherwise(start)
    return taken.select(*[(text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    return with_taken(sizes, mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", "taken")
