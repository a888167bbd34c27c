"""Mine collocations: phrases whose words occur together more often than their parts suggest.

1. Chunks of documents send the keys of their words and word pairs, and learn
   which of them are frequent in the whole corpus.  A frequent phrase has only
   frequent pairs, so everything else can stay where it is.
2. Each chunk sorts the sequences that are left into a weighted automaton and
   cuts it by ranges of hashed prefixes.  A range unites the automata of all
   chunks and sums their counts.
3. The parts of every candidate are looked up by composing them with the
   automaton of their range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T
from plantwatch.llm.tables import stored
from plantwatch.llm.transducers import Counts, from_table, to_table

_BREAKS = T.byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_GAPS = _BREAKS | T.byte_set((0x20, 0x20), (0x09, 0x09))
_SEEN = np.dtype([("key", "<u4"), ("n", "<u2")])
_RANGE_BYTES = 8 << 20
_LOW, _MIX = np.uint64(0xFFFFFFFF), np.uint64(0xD6E8FEB86659FD93)
_AUTOMATON = "range int, words array<string>, sizes binary, arcs binary"


def _longer(key: np.ndarray, name: np.ndarray) -> np.ndarray:
    """The key of a sequence with one more word."""
    return T.mixed(key * _MIX + name)


def _whole(column) -> np.ndarray:
    """Names of whole strings."""
    data, offsets = T.utf8(column)
    return T.word_names(data, offsets[:-1], offsets[1:])


class _Words:
    """The words of one chunk: their bytes, names, languages, and whether the next one is in the same piece."""

    def __init__(self, table: pa.Table):
        data, offsets = T.utf8(table["text"])
        self.data = T.lower_ascii(data)
        self.starts, self.ends, first = T.words(self.data, offsets, _GAPS)
        self.names = T.word_names(self.data, self.starts, self.ends)
        langs = table["lang"].combine_chunks().dictionary_encode()
        langs = langs.combine_chunks() if isinstance(langs, pa.ChunkedArray) else langs
        self.langs, self.lang_keys = langs.dictionary, _whole(langs.dictionary)
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
        breaks = np.append(0, np.cumsum(_BREAKS[self.data]))
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = breaks[self.starts[1:]] == breaks[self.ends[:-1]]
        self.joined[first[1:][first[1:] > 0] - 1] = False
        self.one = _longer(self.lang_keys[self.lang], self.names)
        self.two = _longer(self.one[:-1], self.names[1:])

    def pairs(self) -> np.ndarray:
        return self.two[self.joined[:-1]]


def _count_chunk(table: pa.Table, answer: K.Answer, longest: int, n_ranges: int) -> list[tuple[int, Counts]]:
    """The chunk's counts of frequent sequences, as one automaton for each range."""
    found = _Words(table)
    size = len(found.names)
    _, place, word = np.unique(found.names, return_index=True, return_inverse=True)
    raw = found.data.tobytes()
    words = pa.array([raw[a:b] for a, b in zip(found.starts[place].tolist(), found.ends[place].tolist())],
                     pa.binary()).cast(pa.string())
    words = pa.concat_arrays([words, found.langs])
    frequent = answer.holds(found.one)
    pair = np.zeros(size, bool)
    pair[: size - 1] = found.joined[:-1] & answer.holds(found.two) if size else False
    pair[: size - 1] &= frequent[:-1] & frequent[1:]
    starts = [np.flatnonzero(frequent)]
    for n in range(2, longest + 1):
        at = starts[-1][starts[-1] + n <= size]
        starts.append(at[pair[at + n - 2]])
    langs, totals = np.unique(found.lang, return_counts=True)
    rows = np.full((len(langs) + sum(map(len, starts)), longest + 2), -1, np.int32)
    weights = np.ones(len(rows), np.int64)
    keys, done = found.lang_keys[langs], len(langs)
    rows[:done, 0], rows[:done, 1], weights[:done] = K.bucket_of(keys, n_ranges), langs + len(place), totals
    for n, at in enumerate(starts, 1):
        own = rows[done : done + len(at)]
        own[:, 0] = K.bucket_of(found.two[at] if n > 1 else found.one[at], n_ranges)
        own[:, 1] = found.lang[at] + len(place)
        for k in range(n):
            own[:, 2 + k] = word[at + k]
        done += len(at)
    whole = Counts.of(words, rows, weights)
    return list(zip(whole.levels[0]["label"].tolist(), whole.split())) if whole.levels else []


def _automata(found: list[tuple[int, Counts]]) -> pa.Table:
    table = to_table([counts for _, counts in found])
    return table.add_column(0, "range", pa.array([number for number, _ in found], pa.int32()))


def phrase_counts(docs: DataFrame, longest: int, least: int, chunk_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """Automata with the counts of all sequences of up to ``longest`` words that occur ``least`` times.

    Returns a table with one row for each range of prefixes, and the number of
    ranges.  Sequences begin with their language, and the language alone has the
    number of its words.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    chunks, size = K.chunked(docs, ["text", "lang"], chunk_bytes)
    n_buckets, n_ranges = K.parts(size // 6, K.BUCKET_KEYS), max(K.parts(size, _RANGE_BYTES), min(64, K.parts(size, 1 << 16)))
    enough = min(least, 0xFFFF)

    def screen(table: pa.Table) -> pa.Table:
        found = _Words(table)
        keys, n = np.unique(np.concatenate([found.one, found.pairs()]), return_counts=True)
        body = np.empty(len(keys), _SEEN)
        body["key"], body["n"] = (keys & _LOW).astype(np.uint32), np.minimum(n, enough)
        return K.parcel_table(table["chunk"][0].as_py(), K.bucket_of(keys, n_buckets).astype(np.int64), body)

    def frequent(table: pa.Table) -> pa.Table:
        seen, row = K.bodies(table, _SEEN)
        _, key = np.unique(seen["key"], return_inverse=True)
        hit = np.bincount(key, seen["n"])[key] >= enough
        out = K.parcel_table(0, row[hit], seen["key"][hit])
        sent = out["bucket"].combine_chunks()
        return pa.table({name: table[name].combine_chunks().take(sent) for name in ("bucket", "chunk")}
                        | {"body": out["body"]})

    def count(table: pa.Table, answer: pa.Table) -> pa.Table:
        return _automata(_count_chunk(table, K.Answer(answer, n_buckets), longest, n_ranges) if len(table) else [])

    def unite(table: pa.Table) -> pa.Table:
        counts = Counts.union(from_table(table), longest + 1)
        rows, weights = counts.sequences(longest + 1)
        kept = (weights >= least) | (rows[:, 1] < 0)
        return _automata([(table["range"][0].as_py(), Counts.of(counts.words, rows[kept], weights[kept]))])

    by_chunk = chunks.groupBy("chunk")
    answers = by_chunk.applyInArrow(screen, K.PARCEL).groupBy("bucket").applyInArrow(frequent, K.PARCEL)
    parts = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(count, _AUTOMATON)
    return stored(parts.groupBy("range").applyInArrow(unite, _AUTOMATON), "phrase-counts"), n_ranges


def _spelled(batches):
    """The sequences of each automaton: ``lang``, ``words`` and ``count``."""
    for batch in batches:
        for counts in from_table(pa.Table.from_batches([batch])):
            rows, weights = counts.sequences(max(1, len(counts.levels)))
            used = rows[:, 1:] >= 0
            flat = counts.words.take(pa.array(rows[:, 1:][used]))
            ends = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [counts.words.take(pa.array(rows[:, 0])), pa.ListArray.from_arrays(pa.array(ends), flat),
                 pa.array(weights)], names=["lang", "words", "count"])


def _looked_up(parts: DataFrame, automata: DataFrame, n_ranges: int) -> DataFrame:
    """The count of each ``lang`` and ``words`` in ``parts``, by composition with the automaton of its range."""
    def sequences(table):
        words = table["words"].combine_chunks()
        words = pa.concat_arrays(words.chunks) if isinstance(words, pa.ChunkedArray) else words
        sizes, flat = words.value_lengths().to_numpy(), words.flatten()
        return sizes, np.cumsum(sizes) - sizes, flat

    def route(batches):
        for batch in batches:
            sizes, first, flat = sequences(pa.Table.from_batches([batch]))
            names = np.append(_whole(flat), np.zeros(2, np.uint64))
            lang = _whole(batch["lang"])
            one = _longer(lang, names[first])
            two = _longer(one, names[first + 1])
            key = np.choose(np.minimum(sizes, 2), [lang, one, two])  # longer ones are with the pair they begin with
            yield pa.RecordBatch.from_arrays(
                [pa.array(K.bucket_of(key, n_ranges).astype(np.int32)), *batch.columns],
                names=["range", *batch.schema.names])

    def compose(wanted: pa.Table, table: pa.Table) -> pa.Table:
        sizes, first, flat = sequences(wanted)
        lang = wanted["lang"].combine_chunks()
        lang = pa.concat_arrays(lang.chunks) if isinstance(lang, pa.ChunkedArray) else lang
        rows = np.full((len(wanted), 1 + int(sizes.max(initial=0))), -1)
        rows[:, 0] = np.arange(len(wanted))
        text = np.repeat(np.arange(len(wanted)), sizes)
        rows[text, 1 + np.arange(len(flat)) - first[text]] = len(wanted) + np.arange(len(flat))
        found = np.zeros(len(wanted), np.int64)
        for counts in from_table(table):
            found += counts.compose(pa.concat_arrays([lang, flat]), rows)
        return wanted.select(["lang", "words"]).append_column("count", pa.array(found))

    routed = parts.mapInArrow(route, "range int, lang string, words array<string>")
    return routed.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(
        compose, "lang string, words array<string>, count long")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, per_lang: int = 2000,
                 inside_percent: int = 80) -> DataFrame:
    """The ``per_lang`` best phrases of two to ``longest`` words in each language.

    Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line ends into
    pieces, those at spaces and tabs into words.  A phrase occurs ``a`` times
    within pieces, ``least`` at least.  Cut in two, its parts occur ``l`` and
    ``r`` times, and its score is 2,000,000 * a / (l + r), rounded down, at the
    cut where that is lowest (the first of equal ones).  A phrase is dropped if
    ``inside_percent`` of its count or more is that of one longer phrase around it.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``.  A null text is empty, a null ``lang`` is
    ``und``; other columns are ignored, repeated rows count again, and an empty
    table has no phrase.
    """
    automata, n_ranges = phrase_counts(docs, longest, least)
    spelled = automata.mapInArrow(_spelled, "lang string, words array<string>, count long")
    phrases = stored(spelled.filter("size(words) > 1"), "phrases").withColumnRenamed("count", "a")

    cut = F.explode(F.expr("""flatten(transform(sequence(1, size(words) - 1), k -> array(
        struct(k, 'l' as side, slice(words, 1, k) as part),
        struct(k, 'r' as side, slice(words, k + 1, size(words) - k) as part))))""")).alias("cut")
    cuts = phrases.select("lang", "words", "a", cut).select("lang", "words", "a", "cut.*")
    every = phrases.select("lang", F.array().cast("array<string>").alias("part"))
    parts = cuts.select("lang", "part").union(every).distinct().withColumnRenamed("part", "words")
    counts = stored(_looked_up(parts, automata, n_ranges), "phrase-parts").withColumnRenamed("words", "part")
    sides = [F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("count"))).alias(f"{side}{k}")
             for k in range(1, longest) for side in "lr"]
    score = lambda k: F.expr(f"""if(l{k} is null, null, named_struct('score',
        cast(2000000 as decimal(38, 0)) * a div (cast(l{k} as decimal(38, 0)) + r{k}), 'k', {k}, 'l', l{k}, 'r', r{k}))""")
    scored = cuts.join(counts, ["lang", "part"]).groupBy("lang", "words", "a").agg(*sides).select(
        "lang", "words", "a", F.array_min(F.array(*map(score, range(1, longest)))).alias("cut"))

    inner = F.explode(F.expr("""flatten(transform(sequence(2, size(words) - 1), n ->
        transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))""")).alias("words")
    around = phrases.filter("size(words) > 2").select("lang", "a", inner).groupBy("lang", "words").agg(
        F.max("a").alias("around"))
    share = lambda column, percent: F.col(column).cast("decimal(38,0)") * percent
    best = scored.join(around, ["lang", "words"], "left").filter(
        F.col("around").isNull() | (share("around", 100) < share("a", inside_percent))).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, as one language may have most phrases.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(n_ranges))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(
            F.col("rank") <= per_lang)
    totals = counts.filter("size(part) = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
