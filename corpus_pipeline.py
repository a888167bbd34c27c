"""Turn a folder of documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the ``docs`` of the next one, so a lost
executor never costs more than one stage.  All but the last return the columns
of ``documents``.  ``folder`` also holds ``labels``, which the quality stage
learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.mixing import mix_documents
from plantwatch.llm.near_dedup import near_duplicates
from plantwatch.llm.packing import pack_corpus
from plantwatch.llm.quality import quality_scores
from plantwatch.llm.tables import stored
from plantwatch.llm.window_dedup import remove_repeated_windows


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among the wanted ones; a null id matches a null id."""
    wanted = wanted.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _only(docs, quality_scores(docs, labels, held_out=F.lit(False)).filter("predicted = 1"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all others."""
    return _only(docs, near_duplicates(docs).filter("kept"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any stay as they are."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    kept = remove_repeated_windows(docs, keep=others, tidy=False)
    changed = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their shares of the mix."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
