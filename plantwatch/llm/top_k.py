"""Exact top-k search by inner product, with the MaxScore strategy.

Components are the terms of a vector.  In every shard each term has bounds: the
least and the most it can add to the score of any vector there.  Terms are
ordered by how far these lie apart.  A vector that gains nothing from the
essential ones can't reach the current k-th score with all others at their most;
how many are essential follows from the bounds and that score.  They are summed
for all vectors, and the others are only looked up for vectors that are still
competitive.  The best of all shards are merged at the end.

Queries come in blocks and vectors in shards; a task sees one block and one
shard, so neither side has to fit into memory or be broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm import keys as K

_SHARD, _BLOCK = 8192, 1024
_FOUND = "query_id long, vec_id long, score long"
_STEP = 8


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``terms``, the components as floor(scale * x).

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    value = lambda x: F.floor(x.cast("double") * F.lit(float(scale)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", value).alias("terms"))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components; a vector shorter than ``width`` is zero in the rest."""
    table = table.sort_by("vec_id")
    terms = table["terms"].combine_chunks()
    if isinstance(terms, pa.ChunkedArray):
        terms = pa.concat_arrays(terms.chunks)
    sizes = terms.value_lengths().to_numpy()
    out = np.zeros((len(table), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = terms.flatten().to_numpy()
    return table["vec_id"].to_numpy(), out


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(score) > k:
        keep = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    else:
        keep = np.arange(len(score))
    return keep[np.lexsort((ids[keep], -score[keep]))[:k]]


def max_score(query: np.ndarray, own_id: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray,
              high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard; ``postings`` has one row per term."""
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    # A first k-th score, from the vectors that look best in the strongest terms.
    strongest = order[:_STEP]
    partial = query[strongest] @ postings[strongest]
    seeds = np.argpartition(partial, -(4 * k))[-(4 * k):] if len(ids) > 4 * k else np.arange(len(ids))
    seeds = seeds[ids[seeds] != own_id]
    known = query @ postings[:, seeds]
    floor = np.partition(known, len(known) - k)[len(known) - k] if len(known) >= k else None
    alive = np.flatnonzero(ids != own_id)
    essential = len(order)
    if floor is not None:  # the fewest terms without which no vector reaches the k-th score
        without = np.append(0, np.cumsum(least[order])) + rest
        essential = int(np.argmax(without < floor)) if (without < floor).any() else len(order)
    done = max(essential, min(_STEP, len(order)))
    partial = partial[alive] + query[order[_STEP:done]] @ postings[np.ix_(order[_STEP:done], alive)]
    while True:
        if floor is not None:
            competitive = partial + rest[done] >= floor
            alive, partial = alive[competitive], partial[competitive]
        terms = order[done : done + _STEP]
        if not len(terms):
            break
        partial = partial + query[terms] @ postings[np.ix_(terms, alive)]
        done += len(terms)
    best = _best(partial, ids[alive], k)
    return ids[alive][best], partial[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query, itself excluded.

    Both sides have ``vec_id`` and ``terms`` (integers); scores must fit 64
    bits.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties to the smaller ``vec_id``.  A query with fewer candidates gets them
    all, and none gets no row.  A missing component counts as zero.  Rows that
    repeat a ``vec_id`` are candidates of their own.
    """
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("terms"))).first()
    shards, blocks = K.parts(n_vectors, _SHARD), K.parts(queries.count(), _BLOCK)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(asked) and len(shard):
            ids, matrix = _matrix(shard, width)
            low, high = matrix.min(axis=0), matrix.max(axis=0)
            query_ids, rows = _matrix(asked, width)
            if float(np.abs(matrix).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width < 2**52:
                matrix, rows, low, high = (x.astype(float) for x in (matrix, rows, low, high))  # still exact, and faster
            postings = np.ascontiguousarray(matrix.T)
            for query_id, row in zip(query_ids, rows):
                near, score = max_score(row, query_id, ids, postings, low, high, k)
                for column, values in zip(found, (np.full(len(near), query_id), near, score)):
                    column.append(values)
        columns = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in found]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    asked = queries.select("vec_id", "terms", part(blocks).alias("block"), every(shards).alias("shard"))
    stored = vectors.select("vec_id", "terms", part(shards).alias("shard"), every(blocks).alias("block"))
    found = asked.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
