"""Remove passages that an earlier document has already: repeated windows of words.

Every window of ``width`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes in two passes: 32-bit keys of all windows find the few that
several chunks of documents share, then 128-bit keys of those settle which
document has each window first.  Overlapping repeated windows merge into
maximal runs of removed words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T

_WIDE = np.dtype([("a", "<u8"), ("b", "<u8"), ("doc", "<i8")])
_NO_ID = np.iinfo(np.int64).min


class _Windows:
    """The windows of one chunk of documents, ordered by document id."""

    def __init__(self, table: pa.Table, width: int, wide: bool = False):
        self.table = table.sort_by("doc_id")
        ids = self.table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(_NO_ID)
        self.ids = ids.to_numpy()
        a, b, doc, start, self.firsts = [], [], [], [], []
        done = seen = 0
        for piece in T.pieces(self.table):
            data, offsets = T.utf8(piece["text"])
            starts, ends, first = T.words(data, offsets)
            begin, text = T.windows(first, width)
            tokens = T.word_names(data, starts, ends)
            a.append(T.Rolling(tokens).spans(begin, begin + width))
            if wide:
                tokens = T.word_names(data, starts, ends, T.SECOND_BASE)
                b.append(T.Rolling(tokens, T.SECOND_BASE).spans(begin, begin + width))
            doc.append(text + done)
            start.append(begin + seen)
            self.firsts.append(first[:-1] + seen)
            done, seen = done + len(first) - 1, seen + len(starts)
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        self.a, self.b = join(a, np.uint64), join(b, np.uint64)
        self.doc, self.start = self.ids[join(doc, np.int64)] if doc else np.zeros(0, np.int64), join(start, np.int64)
        self.first = np.append(join(self.firsts, np.int64), seen)


def _kept_texts(table: pa.Table, first: np.ndarray, gone: np.ndarray, tidy: bool) -> pa.Array:
    """Each text's remaining words, joined by single spaces unless all are left and ``tidy`` is false."""
    removed = np.add.reduceat(np.append(gone, False), first[:-1], dtype=np.int64) if len(first) > 1 else []
    out, row = [], 0
    for piece in T.pieces(table):
        data, offsets = T.utf8(piece["text"])
        raw = data.tobytes()
        for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            cut = first[row + 1] > first[row] and removed[row]
            if cut or tidy:
                words = raw[at:end].split()
                out.append(b" ".join(compress(words, (~gone[first[row] : first[row + 1]]).tolist()) if cut else words))
            else:
                out.append(raw[at:end])
            row += 1
    return pa.array(out, pa.binary()).cast(pa.string())


def remove_repeated_windows(docs: DataFrame, width: int = 13, keep: tuple[str, ...] = (),
                            tidy: bool = True, chunk_bytes: int = 4 << 20) -> DataFrame:
    """Remove every word in a window that also starts in a document with a smaller ``doc_id``.

    Words are runs of bytes other than white space (0x20, 0x09 to 0x0D), and a
    window is ``width`` of them in one document.  Windows are judged on the
    input, so a chain of copies loses all but its first member.

    Returns ``doc_id``, ``text`` (the words left, joined by single spaces; with
    ``tidy`` false, a text that loses nothing keeps its white space),
    ``n_words`` before removal, ``n_removed`` and the columns named in ``keep``;
    other columns are ignored.  A null or empty text has no words and comes
    back empty.  Rows that share a ``doc_id`` count as one document and do not
    remove words from each other; a null id counts as the smallest.
    """
    columns = ["doc_id", "text", *keep]
    chunks, size = K.chunked(docs, columns, chunk_bytes)
    n_buckets = K.parts(size // 6, K.BUCKET_KEYS)

    def screen(table: pa.Table) -> pa.Table:
        return K.short_parcels(table["chunk"][0].as_py(), np.unique(_Windows(table, width).a), n_buckets)

    def settle(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table) or not len(answer):
            return K.parcel_table(0, np.zeros(0, np.int64), np.zeros(0, _WIDE))
        found = _Windows(table, width, wide=True)
        hit = K.Answer(answer, n_buckets).holds(found.a)
        wide = np.empty(int(hit.sum()), _WIDE)
        wide["a"], wide["b"], wide["doc"] = found.a[hit], found.b[hit], found.doc[hit]
        wide = wide[np.lexsort((wide["doc"], wide["b"], wide["a"]))]
        new = np.ones(len(wide), bool)
        new[1:] = (wide["a"][1:] != wide["a"][:-1]) | (wide["b"][1:] != wide["b"][:-1])
        wide = wide[new]
        return K.parcel_table(table["chunk"][0].as_py(), K.bucket_of(wide["a"], n_buckets).astype(np.int64), wide)

    def later(table: pa.Table) -> pa.Table:
        """The keys of each chunk that a smaller document id in another chunk has."""
        wide, row = K.bodies(table, _WIDE)
        order = np.lexsort((wide["doc"], wide["b"], wide["a"]))
        wide, row = wide[order], row[order]
        new = np.ones(len(wide), bool)
        new[1:] = (wide["a"][1:] != wide["a"][:-1]) | (wide["b"][1:] != wide["b"][:-1])
        least = wide["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
        hit = wide["doc"] > least
        order = np.argsort(row[hit], kind="stable")
        row, found = row[hit][order], wide["a"][hit][order]
        out = K.parcel_table(0, row, found)
        chunk = table["chunk"].combine_chunks().take(out["bucket"].combine_chunks())
        return pa.table({"bucket": out["bucket"], "chunk": chunk, "body": out["body"]})

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        found = _Windows(table, width)
        earlier, _ = K.bodies(answer, np.uint64)
        hit = K.member(found.a, np.sort(earlier))
        order = np.argsort(found.a, kind="stable")  # windows of one key stay ordered by document
        key, doc = found.a[order], found.doc[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        hit[order] |= doc > (doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc)
        gone = T.covered(found.start[hit], width, int(found.first[-1]))
        before = np.append(0, np.cumsum(gone))
        out = {name: found.table[name] for name in columns}
        out["text"] = _kept_texts(found.table, found.first, gone, tidy)
        out["n_words"] = pa.array(np.diff(found.first))
        out["n_removed"] = pa.array(before[found.first[1:]] - before[found.first[:-1]])
        return pa.table(out)

    schema = chunks.select(*columns).schema.add("n_words", "long").add("n_removed", "long")
    by_chunk = chunks.groupBy("chunk")
    candidates = K.shared(by_chunk.applyInArrow(screen, K.PARCEL))
    exact = by_chunk.cogroup(candidates.groupBy("chunk")).applyInArrow(settle, K.PARCEL)
    repeats = exact.groupBy("bucket").applyInArrow(later, K.PARCEL)
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(remove, schema)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of words, of removed words, and the digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
