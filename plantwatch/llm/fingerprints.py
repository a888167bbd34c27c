"""Document fingerprints that survive edits: content-defined chunks.

A gear hash runs over the bytes of a text, and a chunk ends where the hash is
small.  Cuts are normalised: rare before the usual chunk size, frequent after
it, so sizes stay close together.  Because a cut depends only on the bytes
just before it, an insertion changes the chunks around it and no others.  The
fingerprint is the set of chunk digests with their lengths; the weight of the
shared chunks measures how much of one text another contains.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T

#: Chunk sizes in bytes.  The hash sees 32 bytes, so a chunk of at least 32 never depends on its predecessor.
SHORTEST, USUAL, LONGEST = 32, 80, 256
_GEAR = (T.mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_RARE, _FREQUENT = np.uint32(1 << 25), np.uint32(1 << 27)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every chunk."""
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # the sum over the last 32 bytes, each doubled once per step
        shifted = gear[:-shift] << np.uint32(shift)
        gear = gear.copy()
        gear[shift:] += shifted
    far = np.int64(len(data) + LONGEST)
    rare = np.append(np.flatnonzero(gear < _RARE) + 1, far)
    frequent = np.append(np.flatnonzero(gear < _FREQUENT) + 1, far)
    text = np.flatnonzero(np.diff(offsets))
    at, found = offsets[:-1][text], []
    while len(text):  # the next chunk of every text that has one
        cut = rare[np.searchsorted(rare, at + SHORTEST)]
        late = cut > at + USUAL
        cut[late] = frequent[np.searchsorted(frequent, at[late] + USUAL)]
        cut = np.minimum(np.minimum(cut, at + LONGEST), offsets[1:][text])
        found.append((text, at, cut))
        more = cut < offsets[1:][text]
        text, at = text[more], cut[more]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


class Fingerprints:
    """The fingerprints of the texts of a column."""

    def __init__(self, column):
        codes, weights, done = [], [], 0
        for piece in T.pieces(pa.table({"text": column}), max_bytes=4 * T.PIECE_BYTES):
            data, offsets = T.utf8(piece["text"])
            text, start, end = chunk_ends(data, offsets)
            digest = T.Rolling(data).spans(start, end) >> np.uint64(32)
            codes.append(((text + done).astype(np.uint64) << np.uint64(32)) | digest)
            weights.append(end - start)
            done += len(piece)
        self.size = done
        codes = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        self.codes, first = np.unique(codes, return_index=True)
        self.weights = (np.concatenate(weights) if weights else np.zeros(0, np.int64))[first]
        self.text = (self.codes >> np.uint64(32)).astype(np.int64)

    def strings(self) -> list[str]:
        """Ten hex digits per distinct chunk, in order: its digest and its length less one."""
        out = np.empty(len(self.codes), np.dtype([("digest", ">u4"), ("length", "u1")]))
        out["digest"], out["length"] = self.codes & np.uint64(0xFFFFFFFF), self.weights - 1
        whole, ends = out.tobytes().hex(), (10 * np.searchsorted(self.text, np.arange(self.size + 1))).tolist()
        return [whole[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def contained_in(self, other: Fingerprints) -> np.ndarray:
        """The share of each text, by length of chunks, that the same row of ``other`` contains.

        An empty text is contained in an empty one only.
        """
        whole = np.bincount(self.text, self.weights, self.size)
        shared = np.bincount(self.text, self.weights * K.member(self.codes, other.codes), self.size)
        empty = np.bincount(other.text, minlength=self.size) == 0
        return np.where(whole > 0, shared / np.maximum(whole, 1), empty.astype(float))


def fingerprint_column(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text; that of a null or empty text is empty."""
    def compute(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(Fingerprints(batch["text"]).strings(), pa.string())],
                names=["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(compute, docs.select("doc_id").schema.add("fingerprint", "string"))


def _neighbour_cells(docs: DataFrame, cell_bytes: int) -> DataFrame:
    """The documents in cells by range of ``doc_id``, each with the first text of the next cell as a guest."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    n = max(K.parts(size, cell_bytes), min(64, K.parts(size, 1 << 16)))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def cell(ids):
        import pandas as pd
        return pd.Series(np.searchsorted(cuts, ids.fillna(np.iinfo(np.int64).min).astype("int64")).astype(np.int32))

    placed = docs.select("doc_id", cell("doc_id").alias("cell"))
    # One row per cell: its highest id goes to the cell above it, and that of the highest to the lowest.
    heads = placed.groupBy("cell").agg(F.max("doc_id").alias("head"))
    above = F.lead("cell").over(Window.orderBy("cell"))
    lowest = F.min("cell").over(Window.partitionBy())
    heads = heads.select(F.col("head"), F.coalesce(above, lowest).alias("to_cell"))
    guests = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head"))).select(
        "doc_id", "text", F.col("to_cell").alias("cell"), F.lit(True).alias("guest"))
    return docs.select("doc_id", "text", cell("doc_id").alias("cell"), F.lit(False).alias("guest")).union(guests)


def edit_resistance(docs: DataFrame, cell_bytes: int = 4 << 20) -> DataFrame:
    """Compare each text's fingerprint with that of an edited text and of the next document.

    The next document has the next smaller ``doc_id`` (equal ids in order of
    text, null last), and the first follows the last.  The edited text has the
    last half of its characters replaced by the first ones of the next
    document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    docs = docs.select("doc_id", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.set_column(1, "text", pa.array([x or "" for x in table["text"].to_pylist()], pa.string()))
        table = table.sort_by([("guest", "ascending"), ("doc_id", "descending"), ("text", "ascending")])
        n = table["guest"].to_pylist().count(False)
        texts = table["text"].to_pylist()[: n + 1]
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts[:n], texts[1:])]
        own, new = Fingerprints(pa.array(texts[:n], pa.string())), Fingerprints(pa.array(edited, pa.string()))
        following = Fingerprints(pa.array(texts[1:], pa.string()))
        return pa.table({
            "doc_id": table["doc_id"][:n],
            "n_chars": pa.array([len(x) for x in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array(own.strings(), pa.string()),
            "edited_fingerprint": pa.array(new.strings(), pa.string()),
            "near_edited": pa.array(own.contained_in(new)), "near_next": pa.array(own.contained_in(following)),
        })

    schema = docs.select("doc_id").schema.add("n_chars", "long")
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        schema = schema.add(name, "string")
    return _neighbour_cells(docs, cell_bytes).groupBy("cell").applyInArrow(
        compare, schema.add("near_edited", "double").add("near_next", "double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it holds up against an edit."""
    return edit_resistance(spark.read.parquet(f"{folder}/documents.parquet"))
