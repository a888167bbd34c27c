"""Which keys of one chunk of documents does another chunk hold as well?

A corpus has about as many text windows as words or bytes, so one row per
window would cost far more than the text itself.  Each chunk of documents
therefore sends its distinct 64-bit keys in parcels, one per bucket of the key
range, and a bucket answers every chunk with those of its keys that others
sent too.  The number of buckets grows with the corpus, so the memory for one
stays the same, and a key that occurs in every document reaches its bucket
once per chunk.

Parcels hold the low 32 bits of the keys.  In a bucket of a few million keys a
wrong match is then rare and costs only a closer look: answers are candidates,
and callers settle them on wider keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_KEYS = 1 << 20
PARCEL = "bucket int, chunk int, body binary"
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def parts(amount: int | None, each: int) -> int:
    """How many parts of about ``each`` hold ``amount``."""
    return max(1, -(-int(amount or 0) // each))


def chunked(docs: DataFrame, columns: list[str], chunk_bytes: int) -> tuple[DataFrame, int]:
    """The documents with a ``chunk`` number that depends only on ``doc_id``, and their bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # At least a few chunks for every core, so that small corpora use all of them too.
    n = max(parts(size, chunk_bytes), min(64, parts(size, 1 << 16)))
    return docs.select(*columns, F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("chunk")), size


def bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> _HALF) * np.uint64(n_buckets)) >> _HALF


def parcel_table(chunk: int, buckets: np.ndarray, bodies: np.ndarray) -> pa.Table:
    """One row per bucket; ``buckets`` is sorted and says where each item of ``bodies`` goes."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1)) if len(buckets) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(buckets))
    return pa.table({
        "bucket": pa.array(buckets[cuts].astype(np.int32)),
        "chunk": pa.array(np.full(len(cuts), chunk, np.int32)),
        "body": pa.array([bodies[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    })


def short_parcels(chunk: int, keys: np.ndarray, n_buckets: int) -> pa.Table:
    """Parcels of the low halves of sorted distinct ``keys``."""
    return parcel_table(chunk, bucket_of(keys, n_buckets).astype(np.int64), (keys & _LOW).astype(np.uint32))


def bodies(table: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All items of the parcels in a table, and the row that each came in."""
    found = [np.frombuffer(x, dtype) for x in table["body"].to_pylist()]
    if not found:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    return np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])


def _shared_in_bucket(table: pa.Table) -> pa.Table:
    keys, row = bodies(table, np.uint32)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = member(keys, repeated)
    keys, row = keys[hit], row[hit]
    sent, cuts = np.unique(row, return_index=True)
    ends = np.append(cuts[1:], len(row))
    return pa.table({
        "bucket": table["bucket"].combine_chunks().take(pa.array(sent)),
        "chunk": table["chunk"].combine_chunks().take(pa.array(sent)),
        "body": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    })


def shared(parcels: DataFrame) -> DataFrame:
    """For each parcel, those of its keys that some other chunk sent as well."""
    return parcels.groupBy("bucket").applyInArrow(_shared_in_bucket, PARCEL)


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``keys`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return ordered[at] == keys


class Answer:
    """The answer to one chunk: tells which of its keys may occur in other chunks."""

    def __init__(self, table: pa.Table, n_buckets: int):
        low, row = bodies(table, np.uint32)
        bucket = table["bucket"].to_numpy().astype(np.uint64)
        self.n_buckets = n_buckets
        self.codes = np.sort((bucket[row] << _HALF) | low if len(low) else np.zeros(0, np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return member((bucket_of(keys, self.n_buckets) << _HALF) | (keys & _LOW), self.codes)
