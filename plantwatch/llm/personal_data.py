"""Find personal data: known formats, and identifiers that only their context gives away.

1. E-mail and IP addresses, card and phone numbers are found by their format.
2. These are the seeds of a bootstrap.  The words before a seed are a lexical
   pattern; so are the words before other things that look like identifiers.
   Patterns and identifiers form a graph, over which Spark scores both in turns:
   a pattern is as good as the share of its identifiers that are known to be of
   one kind, and an identifier as its patterns together.
3. Identifiers that good patterns introduce are personal data too.

All of it is DataFrame operations, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run of such characters does (or where the last match ended), and no
# part gives characters back.  So long runs that don't match take linear time and no stack.
_FORMATS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Anything else that looks like an identifier: words with an @, and groups of six digits or more.
    "other": r"[^\s@](?<![^\s@]{2})[^\s@]*+@[^\s@]++|[0-9](?<![A-Za-z0-9][0-9])(?:[ ()./-]{0,2}[0-9]){5,}+(?![A-Za-z0-9])",
}
_NEEDED = {"email": "@", "phone": "+"}
_IP = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})){3}$"
_MARK, _NO_MARK = chr(0xE000), chr(0xE001)  # private characters, of which texts keep only the second
_CONTEXT = 60


def _matches(text: Column, kind: str) -> Column:
    """The text cut at the matches of a format: every second item is a match."""
    marked = F.split(F.regexp_replace(text, _FORMATS[kind], f"{_MARK}$0{_MARK}"), _MARK, -1)
    return F.when(F.contains(text, F.lit(_NEEDED[kind])), marked) if kind in _NEEDED else marked


def _mentions(docs: DataFrame) -> DataFrame:
    """One row for each match of a format, and one without ``kind`` for each text."""
    text = F.coalesce("text", F.lit(""))
    text = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, _NO_MARK)).otherwise(text)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    kinds = list(_FORMATS)
    found = rows.select("doc_id", "row", F.posexplode(F.array(
        *(_matches(F.col("text"), kind) for kind in kinds), F.array(F.lit("")))).alias("kind", "parts"))
    items = found.filter((F.size("parts") > 1) | (F.col("kind") == len(kinds))).select(
        "doc_id", "row", "kind", F.posexplode("parts").alias("at", "item"))
    return items.select(
        "doc_id", "row", F.when(F.col("kind") < len(kinds), F.col("kind")).alias("kind"), "at",
        F.length("item").cast("long").alias("size"),
        F.when(F.col("at") % 2 == 1, F.col("item")).otherwise(F.substring("item", -_CONTEXT, _CONTEXT)).alias("item"))


def _valid(kind: Column, item: Column) -> Column:
    """Whether a match of a format is one of its kind."""
    digits = F.regexp_replace(item, "[^0-9]", "")
    return (F.when(kind == 1, item.rlike(_IP)).when(kind == 2, F.call_function("luhn_check", digits))
            .when(kind == 3, F.length(digits).between(10, 15)).otherwise(True))


def _placed(mentions: DataFrame) -> DataFrame:
    """Valid matches with ``start``, ``end`` and the words before; other identifiers only outside of them."""
    by_place = Window.partitionBy("row", "kind").orderBy("at")
    found = mentions.filter("kind is not null").select(
        "*", F.sum("size").over(by_place).alias("end"), F.lag("item").over(by_place).alias("before")).filter("at % 2 = 1")
    found = found.filter(_valid(F.col("kind"), F.col("item"))).withColumn("start", F.col("end") - F.col("size"))
    known = F.col("kind") < len(KINDS)
    along = Window.partitionBy("row").orderBy("start", "kind", "end")
    earlier = F.max(F.when(known, F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(known, F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    found = found.select("*", earlier.alias("earlier"), later.alias("later"))
    apart = (F.coalesce("earlier", F.lit(0)) <= F.col("start")) & (F.coalesce("later", F.col("end")) >= F.col("end"))
    words = F.filter(F.split(F.lower("before"), r"[^\p{L}]+"), lambda word: word != "")
    return found.filter(known | apart).select("row", "kind", "start", "end", F.lower("item").alias("item"), words.alias("words"))


def _graph(found: DataFrame, support: int) -> DataFrame:
    """Links between patterns (the last word before an identifier, and the last two) and identifiers."""
    last = lambda n: F.when(F.size("words") >= n, F.array_join(F.slice("words", -n, n), " "))
    links = found.filter("size(words) > 0").select(
        F.explode(F.array_compact(F.array(last(1), last(2)))).alias("pattern"), "item", "kind").distinct()
    # Fewer identifiers than the support can never make a pattern good.
    common = links.groupBy("pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= support)
    return stored(links.join(common, "pattern"), "pattern-graph")


def _discovered(links: DataFrame, support: int, confidence: float, rounds: int) -> DataFrame:
    """``item`` and ``kind`` of the identifiers that good patterns introduce."""
    scores = [f"s{k}" for k in range(len(KINDS))]
    unseen = links.filter(F.col("kind") == len(KINDS)).select("pattern", "item")
    fits = lambda k: F.contains("item", F.lit("@")) == F.lit(KINDS[k] == "email")
    items = None
    for _ in range(rounds):
        known = links
        if items is not None:
            known = links.join(items.withColumn("kind", F.lit(len(KINDS))), ["item", "kind"], "left")
        belief = [F.when(F.col("kind") == k, 1.0).otherwise(F.coalesce(score, F.lit(0.0)) if items is not None else 0.0)
                  for k, score in enumerate(scores)]
        share = lambda score: F.when(
            (F.col(score) >= support) & (F.col(score) >= confidence * F.col("n")), F.col(score) / F.col("n")).otherwise(0.0)
        patterns = known.groupBy("pattern", "n").agg(*(F.sum(b).alias(s) for b, s in zip(belief, scores))).select(
            "pattern", *(share(s).alias(s) for s in scores)).filter(F.greatest(*scores) > 0)
        doubt = lambda k: F.sum(F.when(fits(k), F.log1p(-F.least(F.col(scores[k]), F.lit(0.999)))).otherwise(0.0))
        items = stored(unseen.join(patterns, "pattern").groupBy("item").agg(
            *((1 - F.exp(doubt(k))).alias(s) for k, s in enumerate(scores))), "identifier-scores")
    best = F.greatest(*scores)
    kind = F.coalesce(*(F.when(F.col(s) == best, F.lit(k)) for k, s in enumerate(scores)))
    return items.filter(best >= confidence).select("item", kind.alias("found"))


def find_personal_data(docs: DataFrame, support: int = 5, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """The personal data in every whole text, as spans of code points.

    A pattern needs ``support`` identifiers of one kind, and the share
    ``confidence`` of all it introduces.  Returns one row per input row:
    ``doc_id``, ``known`` (what has a known format) and ``spans`` (also what the
    context gives away), sorted arrays of ``start``, ``kind`` (a place in
    ``KINDS``) and ``end`` (exclusive).  A null or empty text has no span;
    repeated rows are texts of their own, and their identifiers count once.
    Other columns are ignored.
    """
    mentions = stored(_mentions(docs), "mentions")
    found = stored(_placed(mentions), "identifiers")
    new = found.filter(F.col("kind") == len(KINDS)).join(
        _discovered(_graph(found, support), support, confidence, rounds), "item")
    spans = found.filter(F.col("kind") < len(KINDS)).select("row", "start", "kind", "end", F.lit(True).alias("base")).union(
        new.select("row", "start", "found", "end", F.lit(False)))
    span = F.struct("start", "kind", "end")
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("known"),
                                     F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    return mentions.filter("kind is null").select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("known", none).alias("known"), F.coalesce("spans", none).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many identifiers of each kind every document has, and where."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda k: F.size(F.filter("known", lambda span: span["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    text = lambda column: F.array_join(
        F.transform(column, lambda span: F.concat_ws(":", name(span), span["start"], span["end"])), ",")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(text("known"), 256).alias("base_sha256"),
                        text("spans").alias("spans"))
