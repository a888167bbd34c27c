"""Find license notices by diagonal voting.

Rolling k-grams of words are joined to the k-grams of known notices.  A match
votes for a diagonal, the word position at which the notice would have to
start.  Neighbouring diagonals are merged, because a changed word count inside
a notice moves the rest of it to the next one, and a merged span counts if it
covers enough of the notice.  All of it is DataFrame operations; the notices
are a fixed small table that travels to the texts, so no text is shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Exact phrases and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Longer notices, found also with small changes.
NOTICES = {
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GRAM = 2
_EVERY_ROW = 0  # a key that each text has once, so that texts without a match stay


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per k-gram of each template."""
    rows, number = [(0, "", True, 0, 0, None)], 0
    for exact, known in ((True, phrases), (False, notices)):
        for text, label in known.items():
            words, number = text.split(), number + 1
            if len(words) < _GRAM:
                raise ValueError(f"a template needs {_GRAM} words: {text!r}")
            rows += [(number, label, exact, len(words) - 1, at, words[at : at + _GRAM])
                     for at in range(len(words) - _GRAM + 1)]
    table = spark.createDataFrame(
        rows, "template int, label string, exact boolean, n_grams int, at int, words array<string>")
    gram = F.when(F.col("words").isNull(), F.lit(_EVERY_ROW)).otherwise(
        F.xxhash64(*[F.get("words", F.lit(i)) for i in range(_GRAM)]))
    return table.select("template", "label", "exact", "n_grams", "at", gram.alias("gram"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  coverage: float = 0.8, slack: int = 2) -> DataFrame:
    """Find phrases and notices in every whole text.

    Words are runs of digits, letters and non-ASCII characters after
    lower-casing A-Z.  ``phrases`` must match exactly; ``notices`` match if spans on
    diagonals at most ``slack`` apart cover the share ``coverage`` of their
    k-grams.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (smallest
    and largest start of those, null if none), ``base_labels``, ``labels``
    (with those of notices) and ``score``, the best coverage found.  A null
    text is empty.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(
        F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(_WORD), F.lit(0)).alias("words"))
    gram = lambda word, at: F.xxhash64(word, *[F.get("words", at + i) for i in range(1, _GRAM)])
    grams = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(
        F.array_append(F.transform("words", gram), F.lit(_EVERY_ROW).cast("long"))).alias("pos", "gram"))
    votes = (
        grams.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "gram")
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_grams",
                 (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("seen"))
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(slack)
    spans = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_grams", "span")
        .agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("diagonal").alias("start"))
        .withColumn("cover", F.try_divide(F.size("seen"), "n_grams"))
        .withColumn("found", F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
    )
    base = F.col("found") & F.col("exact")
    names = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("cover"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
