"""Remove long byte strings that occur anywhere else in the corpus.

A full suffix array of a corpus needs several sorted tuples per byte.  This
job keeps the idea of the difference-cover construction, and sorts far less:

1. Sample the positions of every text that lie in a difference cover.  Two
   equal strings of ``length`` bytes then have a sampled position at the same
   distance from their starts, whatever their offsets.  The blocks at the
   sampled positions get names (Rabin-Karp hashes), which are sorted in ranges.
2. Strings whose sampled blocks all have names of their own cannot repeat.
   Only the remaining positions get names for their full ``length`` bytes.
3. These are merged in sorted ranges; adjacent equal names are repeated strings.

Exact copies of a text are found first by a digest of the whole text: one copy
stands for all in step 2, so a large group of copies costs as much as one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T

#: A perfect difference set: every number is a difference of two members modulo PERIOD.
PERIOD = 133
COVER = (0, 1, 6, 22, 33, 40, 50, 59, 63, 88, 119, 131)
_BLOCKS, _TEXTS, _STRINGS = 0, 1, 2
_PARCEL = "kind int, " + K.PARCEL
#: A bucket of strings implies the high bits of their names, so seven bytes tell them apart.
_NAME = np.dtype((np.uint8, 7))
_COPY = np.dtype([("key", "<u8"), ("own", "?")])


def _with_kind(kind: int, table: pa.Table) -> pa.Table:
    return table.add_column(0, "kind", pa.array(np.full(len(table), kind, np.int32)))


class _Chunk:
    """The texts of one chunk, read piece by piece."""

    def __init__(self, table: pa.Table, length: int):
        self.table, self.length, self.block = table, length, length - PERIOD + 1
        self.digests = self._digests()

    def _digests(self) -> np.ndarray:
        """A 128-bit digest of each text; zero for texts shorter than ``length``."""
        out = []
        for piece in T.pieces(self.table):
            data, offsets = T.utf8(piece["text"])
            raw = memoryview(data)
            out += [hashlib.blake2b(raw[a:b], digest_size=16).digest() if b - a >= self.length else bytes(16)
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return np.frombuffer(b"".join(out), "<u8").reshape(-1, 2)

    def blocks(self, piece) -> tuple:
        """The bytes of a piece, their hashes, and the positions and names of the sampled blocks."""
        data, offsets = T.utf8(piece["text"])
        rolling = T.Rolling(data)
        longest = int(np.diff(offsets).max(initial=0))
        sample = (np.arange(0, longest + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
        counts = np.searchsorted(sample, np.diff(offsets) - self.block, "right")
        text = np.repeat(np.arange(len(counts)), counts)
        at = sample[np.arange(len(text)) - (np.cumsum(counts) - counts)[text]] + offsets[:-1][text]
        return data, offsets, rolling, at, text, rolling.spans(at, at + self.block)

    def all_blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct names of sampled blocks, and those that two places here share."""
        names = [self.blocks(piece)[5] for piece in T.pieces(self.table)]
        names = np.sort(np.concatenate(names)) if names else np.zeros(0, np.uint64)
        new = np.ones(len(names), bool)
        new[1:] = names[1:] != names[:-1]
        return names[new], np.unique(names[~new])

    def copies(self, answer: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which texts have an exact copy, and which stand for their copies (or have none)."""
        found, _ = K.bodies(answer, _COPY)
        found = np.sort(found, order="key")
        long = self.digests.any(axis=1)
        _, first, inverse, counts = np.unique(self.digests[:, 0], return_index=True, return_inverse=True,
                                              return_counts=True)
        elsewhere = K.member(self.digests[:, 0], found["key"]) & long
        other = K.member(self.digests[:, 0], found["key"][~found["own"]])
        stands = (first[inverse] == np.arange(len(inverse))) & ~other & long
        return (elsewhere | (counts[inverse] > 1)) & long, stands

    def strings(self, answer: pa.Table, n_buckets: int) -> tuple:
        """Copied texts, and for each piece the places and names of the strings that may repeat."""
        kind = answer["kind"].to_numpy()
        copied, stands = self.copies(answer.filter(pa.array(kind == _TEXTS)))
        shared = K.Answer(answer.filter(pa.array(kind == _BLOCKS)), n_buckets)
        _, repeated = self.all_blocks()
        out, row = [], 0
        for piece in T.pieces(self.table):
            data, offsets, rolling, at, text, names = self.blocks(piece)
            hit = (shared.holds(names) | K.member(names, repeated)) & stands[row + text]
            at, text = at[hit], text[hit]
            low = np.maximum(at - (PERIOD - 1), offsets[text])
            high = np.minimum(at, offsets[text + 1] - self.length) + 1
            ok = high > low
            change = np.bincount(low[ok], minlength=len(data) + 1) - np.bincount(high[ok], minlength=len(data) + 1)
            starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            out.append((starts, rolling.spans(starts, starts + self.length)))
            row += len(piece)
        return copied, out


def _named(table: pa.Table) -> pa.Table:
    """Answer the chunks that sent names to one bucket."""
    kind = table["kind"][0].as_py()
    if kind == _BLOCKS:
        return _with_kind(kind, K._shared_in_bucket(table))
    if kind == _TEXTS:
        digests, row = K.bodies(table, np.dtype([("a", "<u8"), ("b", "<u8")]))
        chunk = table["chunk"].to_numpy()[row]
        order = np.lexsort((chunk, digests["b"], digests["a"]))
        digests, chunk = digests[order], chunk[order]
        same = np.append(False, digests[1:] == digests[:-1])
        hit = same | np.append(same[1:], False) if len(same) else same
        found = np.empty(int(hit.sum()), _COPY)
        found["key"], found["own"] = digests["a"][hit], ~same[hit]
        order = np.argsort(chunk[hit], kind="stable")
        sent = K.parcel_table(0, chunk[hit][order].astype(np.int64), found[order])
        bucket = pa.array(np.full(len(sent), table["bucket"][0].as_py(), np.int32))
        return _with_kind(kind, pa.table({"bucket": bucket, "chunk": sent["bucket"], "body": sent["body"]}))
    short, row = K.bodies(table, _NAME)
    names = np.pad(short, ((0, 0), (0, 1))).view("<u8").ravel()
    ordered = np.sort(names)
    hit = K.member(names, ordered[1:][ordered[1:] == ordered[:-1]])
    ends = np.searchsorted(row, np.arange(len(table) + 1))
    flags = [np.packbits(hit[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return table.set_column(3, "body", pa.array(flags, pa.binary()))


def remove_repeated_strings(docs: DataFrame, length: int = 200, keep: tuple[str, ...] = (),
                            chunk_bytes: int = 4 << 20) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes and strings never cross texts.  All occurrences go,
    also two in the same text that overlap; strings are judged on the input.

    Returns ``doc_id``, ``kept`` (the remaining bytes, which may end inside a
    character), ``n_bytes`` before removal, ``n_removed``, ``n_spans`` (maximal
    removed runs) and the columns named in ``keep``; other columns are
    ignored.  A null text is empty; texts shorter than ``length`` stay whole.
    Rows that share a ``doc_id`` are separate texts.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    columns = ["doc_id", *keep]
    chunks, size = K.chunked(docs, ["doc_id", "text", *keep], chunk_bytes)
    n_blocks = K.parts(size * len(COVER) // PERIOD, K.BUCKET_KEYS)
    n_strings = K.parts(size // 4, K.BUCKET_KEYS)
    n_texts = K.parts(size >> 10, K.BUCKET_KEYS)

    def sample(table: pa.Table) -> pa.Table:
        chunk, found = table["chunk"][0].as_py(), _Chunk(table, length)
        names = K.short_parcels(chunk, found.all_blocks()[0], n_blocks)
        digests = np.unique(found.digests[found.digests.any(axis=1)], axis=0)
        texts = K.parcel_table(chunk, K.bucket_of(digests[:, 0], n_texts).astype(np.int64), digests)
        return pa.concat_tables([_with_kind(_BLOCKS, names), _with_kind(_TEXTS, texts)])

    def name_strings(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return _with_kind(_STRINGS, K.parcel_table(0, np.zeros(0, np.int64), np.zeros(0, np.uint64)))
        _, found = _Chunk(table, length).strings(answer, n_blocks)
        names = np.unique(np.concatenate([names for _, names in found]))
        return _with_kind(_STRINGS, K.parcel_table(
            table["chunk"][0].as_py(), K.bucket_of(names, n_strings).astype(np.int64),
            names.view(np.uint8).reshape(-1, 8)[:, :7]))

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        flags = answer.filter(pa.array(answer["kind"].to_numpy() == _STRINGS)).sort_by("bucket")
        copied, found = _Chunk(table, length).strings(answer, n_blocks)
        names, counts = np.unique(np.concatenate([names for _, names in found]), return_counts=True)
        sizes = np.bincount(K.bucket_of(names, n_strings).astype(np.int64), minlength=1)
        elsewhere = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
                     for x, n in zip(flags["body"].to_pylist(), sizes[sizes > 0].tolist(), strict=True)]
        repeated = names[(counts > 1) | (np.concatenate(elsewhere) if elsewhere else np.zeros(0, bool))]
        kept, removed, spans, n_bytes, row = [], [], [], [], 0
        for piece, (starts, keys) in zip(T.pieces(table), found, strict=True):
            data, offsets = T.utf8(piece["text"])
            gone = T.covered(starts[K.member(keys, repeated)], length, len(data))
            gone |= np.repeat(copied[row : row + len(piece)], np.diff(offsets))
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            first[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets])
            removed.append(per_text(gone))
            spans.append(per_text(first))
            n_bytes.append(np.diff(offsets))
            left, ends = data[~gone].tobytes(), np.append(0, np.cumsum(np.diff(offsets) - removed[-1])).tolist()
            kept += [left[a:b] for a, b in zip(ends[:-1], ends[1:])]
            row += len(piece)
        numbers = {"n_bytes": n_bytes, "n_removed": removed, "n_spans": spans}
        return pa.table({name: table[name] for name in columns} | {"kept": pa.array(kept, pa.binary())}
                        | {name: pa.array(np.concatenate(x)) for name, x in numbers.items()})

    schema = chunks.select(*columns).schema.add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    by_chunk = chunks.groupBy("chunk")
    answers = by_chunk.applyInArrow(sample, _PARCEL).groupBy("kind", "bucket").applyInArrow(_named, _PARCEL)
    strings = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(name_strings, _PARCEL)
    repeats = strings.groupBy("kind", "bucket").applyInArrow(_named, _PARCEL)
    return by_chunk.cogroup(answers.union(repeats).groupBy("chunk")).applyInArrow(remove, schema)


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes, removed bytes and runs, and the digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
