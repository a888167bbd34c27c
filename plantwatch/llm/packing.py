"""Pack tokenized documents into training sequences by vector best-fit.

Each piece of a document and each open sequence is a vector: tokens, number of
documents, and attention cost (the sum of squared lengths).  Pieces are placed
longest first; a piece goes to the sequence that meets every capacity and is
left with the smallest weighted residual (``rule="norm"``), or whose residual
has the largest weighted product with the piece (``rule="dot"``).

Pieces are dealt at random into groups of a fixed size, so tasks stay small at
any corpus size; sequences never mix groups, which costs less than one
partly filled sequence in a thousand.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plantwatch.llm import keys as K
from plantwatch.llm import texts as T

_CACHED_WORDS = 400_000
_GROUP = 8192


class WordIds:
    """Token ids of words as little-endian 32-bit numbers.  Unknown words of a text are encoded together."""

    _BETWEEN = b"\x01"

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.between = self._encode(self._BETWEEN)

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        marked = {word for word in words if word[-1:] in (b",", b".") and word[:-1].isalpha()}
        plain = ((words - marked) | {word[:-1] for word in marked} | {b",", b"."}).difference(self.known)
        joined = [word for word in plain if self._BETWEEN not in word and b"<|" not in word]
        if len(self.between) == 1 and len(joined) > 1:
            ids = self._encode((b" " + self._BETWEEN + b" ").join(joined))
            ends = np.append(np.flatnonzero(ids == self.between[0]), len(ids)).tolist()
            body, start = ids.tobytes(), 0
            for word, end in zip(joined, ends):
                self.known[word] = body[4 * start : 4 * end]
                start = end + 1
            plain = plain.difference(joined)
        for word in plain:
            self.known[word] = self._encode(word).tobytes()
        for word in marked:  # letters and marks never share a token
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def text(self, text: bytes) -> bytes:
        """The ids of a whole text.  The tokenizer drops white space and case, so words stand alone.

        Only special tokens (``<|...|>``) are told apart by their case.
        """
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        if b"<|" not in text:
            text = text.lower()
        words = text.replace(b"\n", b" ").split(b" ")
        unknown = set(words).difference(self.known)
        if unknown:
            self._learn(unknown)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces of at most ``tokens``.

    The tokenizer must lower-case and drop white space.  A null text is empty
    and gives one piece that holds the end only.  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        ids = _word_ids(shared.value)
        for batch in batches:
            rows = []
            for part in T.pieces(batch):
                data, offsets = T.utf8(part["text"])
                raw, at = data.tobytes(), offsets.tolist()
                for doc, a, b in zip(part["doc_id"].to_pylist(), at[:-1], at[1:]):
                    body = ids.text(raw[a:b]) + end
                    rows += [(doc, i, i * tokens, len(x) // 4, zlib.crc32(x))
                             for i in range(-(-len(body) // (4 * tokens)))
                             for x in [body[4 * i * tokens : 4 * (i + 1) * tokens]]]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (id_type, pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select("doc_id", "text")
    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each piece; ``capacity`` holds tokens, documents and attention cost."""
    item = np.stack([lengths, np.ones_like(lengths), lengths * lengths], 1).astype(float)
    scale = np.sqrt(weights) / capacity
    left = np.empty((len(lengths), 3))
    out, used = np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        after = left[:used] - item[i]
        fits = np.flatnonzero((after >= 0).all(axis=1)) if lengths[i] < capacity[0] else ()
        if len(fits):
            if rule == "norm":
                best = fits[np.argmin((np.square(after[fits] * scale)).sum(axis=1))]
            else:
                best = fits[np.argmax((left[fits] * item[i] * scale * scale).sum(axis=1))]
        else:
            best, used = used, used + 1
            left[best] = capacity
        left[best] -= item[i]
        out[i] = best
    return out


def pack(pieces: DataFrame, n_pieces: int, tokens: int = 4096, documents: int = 1024,
         attention_cost: int = 4096 * 4096, weights: tuple[float, float, float] = (1.0, 0.3, 0.3),
         rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    No sequence exceeds ``tokens``, ``documents`` or ``attention_cost``; a
    piece that alone exceeds a capacity raises an error.  ``n_pieces`` is
    their approximate number and sets the number of groups.
    """
    capacity = np.array([tokens, documents, attention_cost], float)
    groups = K.parts(n_pieces, _GROUP)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        if len(lengths) and (lengths[0] > tokens or lengths[0] ** 2 > attention_cost or documents < 1):
            raise ValueError(f"a piece of {lengths[0]} tokens exceeds the capacity of a sequence")
        bins = best_fit(lengths, capacity, np.array(weights), rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(bins), np.int64)
        offset[order] = starts - np.repeat(starts[first], np.diff(np.append(first, len(bins))))
        group = table["_group"].to_numpy().astype(np.int64)
        return table.drop(["_group"]).append_column("sequence_id", pa.array((group << 32) + bins)) \
            .append_column("offset", pa.array(offset))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
            .groupBy("_group").applyInArrow(place, schema))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_corpus(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)


def pack_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` with the tokenizer file ``word_bpe_49k.json`` or another one."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return pack(token_pieces(docs, file.read()), docs.count())
