"""Find toxic documents and the sentences that make them so.

Labels say only whether a document is toxic, so this is multiple-instance
learning: a sentence gets a logistic score from its words, a document is toxic
if any of its sentences is (noisy-or), and the sentence weights are fitted to
the document labels through that rule.  Words count whole and by their first
bytes, which catches inflected forms.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import texts as T
from plantwatch.llm.tables import crc_fold, labelled, stored

_BITS = 20
_STEMS = (4, 5, 6, 7, 8, 9)
_NOT_WORD = T.byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class Sentences:
    """The sentences of a piece of a text column, and the features of their words."""

    def __init__(self, column):
        raw, offsets = T.utf8(column)
        data, self.n_texts = T.lower_ascii(raw), len(offsets) - 1
        last = _ENDS[raw]
        last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        self.ends = np.flatnonzero(last) + 1
        self.starts = np.append(0, self.ends[:-1])[: len(self.ends)]
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.begin = self.starts - offsets[self.text]
        self.size = self.ends - self.starts
        starts, ends, _ = T.words(data, offsets, _NOT_WORD)
        rolling = T.Rolling(data)
        names, owner = [rolling.spans(starts, ends)], [np.arange(len(starts))]
        for stem in _STEMS:
            long = np.flatnonzero(ends - starts >= stem)
            names.append(rolling.spans(starts[long], starts[long] + stem) + np.uint64(stem))
            owner.append(long)
        sentence = np.searchsorted(self.ends, starts, "right")
        self.feature = (T.mixed(np.concatenate(names)) >> np.uint64(64 - _BITS)).astype(np.int64)
        self.sentence = sentence[np.concatenate(owner)]

    def distinct(self, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentence and column of the features that have one; a repeated feature counts once in a sentence."""
        used = column[self.feature]
        hit = used >= 0
        pairs = np.unique((self.sentence[hit] << _BITS) | used[hit])
        return pairs >> _BITS, pairs & ((1 << _BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights of the telling features, the column of each hashed feature (or -1), and a weight of all sentences."""

    weights: np.ndarray
    column: np.ndarray
    bias: float

    def hazard(self, found: Sentences) -> np.ndarray:
        """For each sentence, -log(1 - its probability of being toxic)."""
        sentence, used = found.distinct(self.column)
        z = np.bincount(sentence, self.weights[used], len(found.ends)) + self.bias
        return np.logaddexp(0, z)


def _feature_counts(examples: DataFrame) -> np.ndarray:
    """In how many clean and toxic documents each feature occurs; the last entries count the documents."""
    size = 1 << _BITS

    def tally(batches):
        total = np.zeros((2, size + 1), np.int32)
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False) > 0
            done = 0
            for piece in T.pieces(batch):
                found = Sentences(piece["text"])
                pairs = np.unique((found.text[found.sentence] << _BITS) | found.feature)
                toxic = label[done + (pairs >> _BITS)]
                for k in (0, 1):
                    total[k, :size] += np.bincount(pairs[toxic == k] & (size - 1), minlength=size).astype(np.int32)
                done += len(piece)
            total[:, size] += np.bincount(label, minlength=2)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    counts = examples.repartition(8).mapInArrow(tally, "counts binary")
    return sum(np.frombuffer(row.counts, np.int32).reshape(2, -1).astype(np.int64) for row in counts.toLocalIterator())


def _telling(counts: np.ndarray, least: float) -> np.ndarray:
    """The features that occur in toxic documents far more often than in clean ones."""
    clean, toxic = counts[0, :-1] + 0.5, counts[1, :-1] + 0.5
    n_clean, n_toxic = counts[0, -1] + 1, counts[1, -1] + 1
    odds = np.log(toxic / n_toxic) - np.log(clean / n_clean)
    strength = odds / np.sqrt(1 / toxic + 1 / clean)
    return np.flatnonzero((strength > least) & (toxic > 1))


def fit_toxicity(examples: DataFrame, least_strength: float = 2.5, penalty: float = 0.002,
                 tolerance: float = 1e-4, patience: int = 20) -> ToxicityModel:
    """Fit to a bounded table of ``text`` and ``label`` (1: toxic).

    Features count whose log odds of toxic against clean documents exceed
    ``least_strength`` standard errors.  Only sentences with such words travel
    to the driver.  Fitting ends when
    ``patience`` steps in a row have not lowered the loss by the share
    ``tolerance``; the best weights found are returned.
    """
    chosen = _telling(_feature_counts(examples), least_strength)
    column = np.full(1 << _BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def active(batches):
        for batch in batches:
            label, done = batch["label"].to_numpy(zero_copy_only=False), 0
            for piece in T.pieces(batch):
                found = Sentences(piece["text"])
                pairs = np.stack(found.distinct(column), 1).astype(np.int32)
                text = found.text[pairs[:, 0]]
                cuts = np.searchsorted(text, np.arange(len(piece) + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(label[done : done + len(piece)]),
                    pa.array(np.bincount(found.text, minlength=len(piece))),
                    pa.array([pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["label", "n", "pairs"])
                done += len(piece)

    rows = examples.mapInArrow(active, "label double, n long, pairs binary").toArrow()
    label, n = rows["label"].to_numpy(), rows["n"].to_numpy().astype(float)
    found = [np.frombuffer(x, np.int32).reshape(-1, 2) for x in rows["pairs"].to_pylist()]
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int32)
    _, bag, inverse = np.unique((doc << 32) | pairs[:, 0], return_index=True, return_inverse=True)
    bag, used = doc[bag], pairs[:, 1]
    plain = n - np.bincount(bag, minlength=len(n))  # sentences that have no telling word
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    best, lowest, since = weights.copy(), np.inf, 0
    for step in count(1):
        z = np.bincount(inverse, weights[used], len(bag)) + weights[-1]
        total = np.bincount(bag, np.logaddexp(0, z), len(n)) + plain * np.logaddexp(0, weights[-1])
        likely = -np.log(-np.expm1(-np.maximum(total, 1e-6)))
        loss = np.where(label > 0, likely, total).sum() + penalty / 2 * (weights[:-1] ** 2).sum()
        since = 0 if loss < lowest * (1 - tolerance) - 1e-6 * len(n) else since + 1
        if loss < lowest:
            best, lowest = weights.copy(), loss
        if since == patience:
            return ToxicityModel(best[:-1], column, float(best[-1]))
        slope = np.where(label > 0, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        at = slope[bag] * np.exp(-np.logaddexp(0, -z))
        gradient = np.append(np.bincount(used, at[inverse], len(chosen)),
                             at.sum() + (slope * plain).sum() / (1 + np.exp(-weights[-1])))
        gradient[:-1] += penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _within(examples: DataFrame, max_bytes: int) -> DataFrame:
    """A random share of the examples, the same on every run, with at most ``max_bytes`` of text."""
    part, chosen, size = F.pmod(F.xxhash64("doc_id", F.lit("bytes")), F.lit(1024)), [], 0
    parts = examples.groupBy(part.alias("part")).agg(F.sum(F.octet_length("text")).alias("size")).orderBy("part").collect()
    for row in parts:
        if size + (row["size"] or 0) <= max_bytes:
            chosen, size = [*chosen, row.part], size + (row["size"] or 0)
    return examples if len(chosen) == len(parts) else examples.filter(part.isin(chosen))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out, threshold: float = 0.7,
                    max_examples: int = 30_000, max_bytes: int = 1 << 28) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and score every whole text.

    Rows of ``labels`` for which ``held_out`` is true are never learned from,
    and of the others a random sample of at most about ``max_examples`` texts and
    at most ``max_bytes`` of text.  Repeated rows are scored, and learned from,
    like any others.  Returns ``doc_id``,
    ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on), and where the
    worst sentence lies: ``worst_start`` and ``worst_bytes`` in UTF-8 bytes.  A
    null or empty text has no sentence and scores 0; without labelled
    documents every score is 0.
    """
    docs = docs.select("doc_id", "text")
    wanted = F.broadcast(labelled(labels, "toxic", held_out, max_examples))  # bounded by max_examples
    examples = stored(docs.join(wanted, "doc_id").select("doc_id", "text", "label"), "toxicity-examples")
    examples = _within(examples, max_bytes)
    model = None if examples.isEmpty() else fit_toxicity(examples)
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            done = 0
            for piece in T.pieces(batch):
                found, n = Sentences(piece["text"]), len(piece)
                hazard = model.value.hazard(found) if model.value else np.zeros(len(found.ends))
                order = np.lexsort((-hazard, found.text))
                first = order[np.flatnonzero(np.diff(found.text[order], prepend=-1))]
                start, size = np.full(n, -1), np.zeros(n, np.int64)
                start[found.text[first]], size[found.text[first]] = found.begin[first], found.size[first]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, n), pa.array(-np.expm1(-np.bincount(found.text, hazard, n))),
                     pa.array(start, mask=start < 0), pa.array(size, mask=start < 0)],
                    names=["doc_id", "score", "worst_start", "worst_bytes"])
                done += n

    schema = docs.select("doc_id").schema.add("score", "double").add("worst_start", "long").add("worst_bytes", "long")
    return docs.mapInArrow(score, schema).select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_start", "worst_bytes")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    held_out = crc_fold(3) == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity_scores(docs, labels, held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_start", "worst_bytes")
