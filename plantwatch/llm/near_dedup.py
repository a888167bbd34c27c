"""Group near-duplicate documents with SetSketch registers.

1. Every text becomes a set of word shingles, and the set a sketch: for each
   register the minimum of exponential hashes, on a logarithmic scale cut to
   one byte.  Texts with equal sets form one class from here on.
2. Bands of registers put similar classes into common buckets.  Buckets are
   linked to their least member only, and the connected parts of these links
   are neighbourhoods: similar classes meet in one.
3. In a neighbourhood, register comparisons give the likelihood that two sets
   are similar; pairs that may be are verified on their full sets.  The search
   spreads from linked classes to the ones still unlinked, so that a large
   group of near copies is compared with few of its members, and no pairs are
   written out.  A very large neighbourhood is cut into blocks, and every two
   blocks meet in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T
from plantwatch.llm.components import connected_components
from plantwatch.llm.tables import stored

REGISTERS, BANDS, BAND_SIZE = 128, 64, 7
_LOG_BASE, _RATE = np.log(1.1), 20.0
_TEXTS = 4096  # a text's number in its piece takes 12 bits, the name of a shingle 52
_LOW, _HIGH = np.uint64(12), np.uint64(52)
_BLOCK, _UNIT = 2_000_000, 100_000
_CELLS = 1 << 20
_random = np.random.default_rng(5)
_SEEDS = _random.integers(1, 2**32, (REGISTERS, 2), dtype=np.uint32) | np.uint32(1)
_CHOSEN = np.array([_random.permutation(REGISTERS)[:BAND_SIZE] for _ in range(BANDS)])


def shingle_sets(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in order, and where those of each text begin.

    A text with fewer than ``width`` words has one shingle, all of its words.
    """
    data, offsets = T.utf8(column)
    data = T.lower_ascii(data)
    starts, ends, first = T.words(data, offsets)
    names = T.Rolling(T.word_names(data, starts, ends))
    begin, text = T.windows(first, width)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    shingles = np.append(names.spans(begin, begin + width), names.spans(first[short], first[short + 1]))
    codes = np.sort((np.append(text, short).astype(np.uint64) << _HIGH) | (shingles >> _LOW))
    if len(codes):
        codes = codes[np.append(True, codes[1:] != codes[:-1])]
    return codes & np.uint64((1 << 52) - 1), np.searchsorted(codes >> _HIGH, np.arange(len(offsets)))


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers for each set; zeros for an empty one."""
    out = np.zeros((len(first) - 1, REGISTERS), np.uint8)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(26)).astype(np.uint32)
    base = (low * np.uint32(0x9E3779B1)) ^ high
    least = np.empty((len(some), REGISTERS), np.uint32)
    for i, (a, b) in enumerate(_SEEDS):
        x = (base ^ b) * a
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        least[:, i] = np.minimum.reduceat(x, first[some])
    exponential = -np.log1p(-(least + 0.5) / 2**32) / _RATE
    out[some] = np.clip(np.floor(1 - np.log(exponential) / _LOG_BASE), 0, 255)
    return out


def likely_similar(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``least`` or more with the first.

    The numbers of greater, smaller and equal registers have a joint
    likelihood for each similarity.  Sets are ruled out only where a similarity
    0.3 lower explains them far better.
    """
    greater, smaller = (sketch > others).sum(axis=1), (sketch < others).sum(axis=1)
    share = size / (size + sizes)

    def likelihood(similarity: float) -> np.ndarray:
        chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (0.1 / 1.1)) / _LOG_BASE
        up, down = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
        return (greater * np.log(up) + smaller * np.log(down)
                + (REGISTERS - greater - smaller) * np.log(np.maximum(1 - up - down, 1e-9)))

    fits = np.minimum(size, sizes) >= least * np.maximum(size, sizes) * (1 - 1e-9)
    return fits & (likelihood(least) + 12 >= likelihood(least - 0.3))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of the first set that each set is connected with by similar pairs."""
    sizes = np.array([len(x) for x in sets])
    first = np.append(0, np.cumsum(sizes))
    flat = np.concatenate(sets)
    registers = sketches(flat, first)
    group, free = np.full(len(sets), -1), np.arange(len(sets))
    while len(free):
        root, free = free[0], free[1:]
        group[root], waiting = root, [root]
        while waiting and len(free):
            i = waiting.pop()
            maybe = free[likely_similar(registers[i], sizes[i], registers[free], sizes[free], percent / 100)]
            if not len(maybe):
                continue
            held = K.member(np.concatenate([sets[j] for j in maybe]), sets[i])
            shared = np.add.reduceat(held, np.append(0, np.cumsum(sizes[maybe])[:-1]), dtype=np.int64)
            found = maybe[100 * shared >= percent * (sizes[i] + sizes[maybe] - shared)]
            group[found] = root
            waiting += found.tolist()
            free = free[group[free] < 0]
    return group


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Size, 128-bit name and sketch of the shingle set of every row."""
    def describe(batches):
        for batch in batches:
            done = 0
            for piece in T.pieces(batch, max_rows=_TEXTS):
                shingles, first = shingle_sets(piece["text"], width)
                names = [T.Rolling(shingles, base).spans(first[:-1], first[1:]).view(np.int64)
                         for base in (T.BASE, T.SECOND_BASE)]
                registers = sketches(shingles, first).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(piece)), pa.array(np.diff(first)), *map(pa.array, names),
                     pa.array([registers[i : i + REGISTERS] for i in range(0, len(registers), REGISTERS)], pa.binary())],
                    names=["doc_id", "n_shingles", "name_a", "name_b", "sketch"])
                done += len(piece)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, name_a long, name_b long, sketch binary")


def _bucket_links(classes: DataFrame) -> DataFrame:
    """Each class with the least class in each of its buckets."""
    def buckets(batches):
        for batch in batches:
            registers = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            ids = batch["class_id"].to_numpy()
            for band, chosen in enumerate(_CHOSEN):
                values = np.zeros((len(ids), 8), np.uint8)
                values[:, :BAND_SIZE], values[:, 7] = registers[:, chosen], band
                yield pa.RecordBatch.from_arrays(
                    [pa.array(T.mixed(values.view("<u8").ravel()).view(np.int64)), pa.array(ids)],
                    names=["bucket", "node"])

    members = classes.select("class_id", "sketch").mapInArrow(buckets, "bucket long, node long")
    least = members.groupBy("bucket").agg(F.min("node").alias("other"), F.count("*").alias("n")).filter("n > 1")
    return members.join(least, "bucket").filter("node <> other").select("node", "other").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of bytes other than white space, with A-Z lower-cased.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` it is linked with, directly or not) and ``kept``
    (whether that is its own).  Null and empty texts are linked with nothing.
    Rows that share a ``doc_id`` are linked only by their texts; null ids come
    back as they are and never stand for others.
    """
    described = stored(_describe(docs, width), "shingle-sketches")
    names = ["name_a", "name_b", "n_shingles"]
    classes = stored(
        described.filter("n_shingles > 0 and doc_id is not null").groupBy(*names)
        .agg(F.min("doc_id").alias("class_id"), F.min("sketch").alias("sketch")), "shingle-classes")
    near = connected_components(_bucket_links(classes)).toDF("class_id", "area")
    near = stored(near.join(classes.select("class_id", *names), "class_id"), "neighbourhoods")
    total = near.agg(F.sum("n_shingles")).first()[0]
    units = K.parts(total, _UNIT)
    areas = near.groupBy("area").agg(F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0))))
    mine = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    # A class meets every other block; small neighbourhoods share a unit of work.
    placed = near.join(areas, "area").select("class_id", "name_a", "area", "blocks", mine.alias("mine"), other.alias("turn"))
    met = F.col("turn") + (F.col("turn") >= F.col("mine")).cast("int")
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("area"), F.lit(units))).otherwise(
        F.xxhash64("area", F.least("mine", met), F.greatest("mine", met)))
    placed = placed.select("class_id", "name_a", "area", unit.alias("unit"))

    def read_sets(batches):
        for batch in batches:
            done = 0
            for piece in T.pieces(batch, max_rows=_TEXTS):
                shingles, first = shingle_sets(piece["text"], width)
                name = T.Rolling(shingles).spans(first[:-1], first[1:]).view(np.int64)
                cuts = first.tolist()
                rows = batch.slice(done, len(piece))
                same = pa.array(name == rows["name_a"].to_numpy())  # another row may share the id
                yield pa.RecordBatch.from_arrays(
                    [rows["unit"], rows["area"], rows["class_id"],
                     pa.array([shingles[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["unit", "area", "class_id", "shingles"]).filter(same)
                done += len(piece)

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("area", "ascending"), ("class_id", "ascending")])
        ids, area = table["class_id"].to_numpy(), table["area"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        cuts = np.append(np.flatnonzero(np.diff(area, prepend=area[0] - 1)), len(ids)).tolist()
        root = np.concatenate([ids[a:b][linked_groups(sets[a:b], percent)] for a, b in zip(cuts[:-1], cuts[1:])])
        return pa.table({"node": ids, "other": root}).filter(pa.array(ids != root))

    # Few texts are near others.  A table of at most _CELLS hash cells, whatever the corpus, keeps
    # most of the rest out of the shuffle; the join then picks exactly the wanted ones.
    cell = F.pmod(F.xxhash64("class_id"), F.lit(_CELLS)).cast("int").alias("cell")
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text").withColumn("cell", cell)
    texts = texts.join(F.broadcast(near.select(cell).distinct()), "cell", "left_semi").drop("cell")
    texts = texts.join(placed, "class_id")
    sets = texts.select("text", "name_a", "unit", "area", "class_id").mapInArrow(
        read_sets, "unit long, area long, class_id long, shingles binary")
    links = sets.groupBy("unit").applyInArrow(link, "node long, other long")
    found = connected_components(links).toDF("class_id", "component_id")
    classes = classes.select("class_id", *names).join(found, "class_id", "left").select(
        *names, F.coalesce("component_id", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(classes, names, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
