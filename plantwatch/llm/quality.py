"""Score text quality from document statistics with random Fourier features.

Cosines of random projections approximate a Gaussian kernel over the
statistics of a text, so a linear ridge fit on them is a kernel method whose
normal equations are plain sums: every partition adds up its own, and only
these fixed-size sums are merged.  Isotonic regression on rows that were not
fitted turns the fitted values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from plantwatch.llm import texts as T
from plantwatch.llm.tables import crc_fold, labelled, stored

_CLASSES = np.zeros(256, np.uint8)  # 0: other symbols
for _code, _range in enumerate(((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0x80, 0xFF)), 1):
    _CLASSES[_range[0] : _range[1] + 1] = _code
for _code, _characters in enumerate((b" \t\r\v\f", b"\n", b".,;:'\"()-", b"!?"), 5):
    _CLASSES[list(_characters)] = _code
_N_CLASSES = 9


def _shares(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The share of flagged items of each text."""
    sums = np.append(0, np.cumsum(flags))[ends]
    return np.diff(sums) / np.maximum(np.diff(ends), 1)


def _repeats(names: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The share of items of each text that an earlier item of the text equals."""
    text = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
    codes = np.sort((text << np.uint64(44)) | (names >> np.uint64(20)))
    again = codes[1:][codes[1:] == codes[:-1]] >> np.uint64(44)
    return np.bincount(again.astype(np.int64), minlength=len(ends) - 1) / np.maximum(np.diff(ends), 1)


def text_statistics(column) -> np.ndarray:
    """One row of statistics for each text: sizes, character classes, words, and repetition."""
    rows = []
    for piece in T.pieces(pa.table({"text": column})):
        data, offsets = T.utf8(piece["text"])
        sizes, n = np.diff(offsets), len(piece)
        text = np.repeat(np.arange(n, dtype=np.int32) * _N_CLASSES, sizes)
        classes = np.bincount(text + _CLASSES[data], minlength=n * _N_CLASSES).reshape(n, _N_CLASSES)
        starts, ends, first = T.words(data, offsets)
        words = T.Rolling(data)
        last = _CLASSES[data[ends - 1]] if len(ends) else np.zeros(0, np.uint8)
        begin = _CLASSES[data[starts]] if len(ends) else np.zeros(0, np.uint8)
        line_starts, line_ends, line_first = T.words(data, offsets, T.byte_set((0x0A, 0x0A)))
        window, _ = T.windows(first, 3)
        names = words.spans(starts, ends)
        grams = T.Rolling(names).spans(window, window + 3)
        gram_ends = np.append(0, np.cumsum(np.maximum(np.diff(first) - 2, 0)))
        length = (ends - starts).astype(float)
        mean = np.diff(np.append(0, np.cumsum(length))[first]) / np.maximum(np.diff(first), 1)
        rows.append(np.column_stack([
            np.log1p(sizes), np.log1p(np.diff(first)), np.log1p(np.diff(line_first)),
            np.sqrt(classes / np.maximum(sizes, 1)[:, None]), np.minimum(mean, 40) / 5,
            _shares(length > 20, first), _shares(length == 1, first), _shares(last == 0, first),
            _shares(last == 8, first), _shares(begin == 2, first),
            _repeats(names, first), _repeats(grams, gram_ends),
            _repeats(words.spans(line_starts, line_ends), line_first)]))
    return np.concatenate(rows) if rows else np.zeros((0, 3 + _N_CLASSES + 9))


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels: scores where steps begin, and their values."""
    at, inverse, weight = np.unique(score, return_inverse=True, return_counts=True)
    value = np.bincount(inverse, label) / weight
    steps: list[list[float]] = []
    for x, y, w in zip(at, value, weight):
        steps.append([x, y, w])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            _, y, w = steps.pop()
            steps[-1][1] = (steps[-1][1] * steps[-1][2] + y * w) / (steps[-1][2] + w)
            steps[-1][2] += w
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


@dataclass
class QualityModel:
    """Everything needed to score texts; its size does not depend on the corpus."""

    center: np.ndarray
    spread: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.cos((statistics - self.center) / self.spread @ self.projection + self.phase)
        return np.column_stack([z * np.sqrt(2 / z.shape[1]), np.ones(len(z))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities: calibrated, and still rising within a step."""
        raw = self.raw(statistics)
        return np.clip(0.98 * np.interp(raw, *self.steps) + 0.02 / (1 + np.exp(-8 * (raw - 0.5))), 0, 1)


def fit_quality(examples: DataFrame, n_features: int = 512, width: float = 6.0, ridge: float = 0.1,
                seed: int = 11, partitions: int = 16) -> QualityModel:
    """Fit on rows with ``statistics`` (array<double>), ``label`` (0 or 1) and ``fold``.

    Rows of fold 0 only calibrate.  ``partitions`` bounds the number of partial
    sums that reach the driver.
    """
    examples = examples.repartition(partitions)
    n = len(examples.select("statistics").first()[0])
    moments = examples.select(*[f(F.col("statistics")[i]) for i in range(n) for f in (F.avg, F.stddev_pop)]).first()
    center, spread = np.array(moments[0::2], float), np.array(moments[1::2], float)
    random = np.random.default_rng(seed)
    model = QualityModel(center, np.where(spread > 1e-9, spread, 1.0), random.normal(size=(n, n_features)) / width,
                         random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1))

    def normal_equations(batches):
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            z = model.features(np.array(batch["statistics"].to_pylist(), float).reshape(-1, n))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         names=["part", "sums"])

    partial = examples.filter("fold <> 0").select("statistics", "label").mapInArrow(
        normal_equations, "part int, sums binary")
    total = sum(np.frombuffer(row.sums) for row in partial.toLocalIterator()).reshape(n_features + 1, -1)
    penalty = np.eye(n_features + 1) * ridge
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    held = examples.filter("fold = 0").select("statistics", "label").collect()
    if held:
        raw = model.raw(np.array([row.statistics for row in held], float))
        model.steps = isotonic(raw, np.array([row.label for row in held], float))
    return model


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row."""
    def measure(batches):
        for batch in batches:
            values = text_statistics(batch["text"])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists.cast(pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(measure, docs.select("doc_id").schema.add("statistics", ArrayType(DoubleType())))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out, threshold: float = 0.3,
                   max_examples: int = 200_000) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``quality``) and score every document.

    Rows of ``labels`` for which the condition ``held_out`` is true are never
    learned from, and of the others a random sample of ``max_examples``.
    Returns ``doc_id``, ``score`` (0 to 1, the probability of good quality) and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts are scored
    like any other; without labelled documents every score is 0.5.
    """
    measured = stored(document_statistics(docs), "text-statistics")
    examples = stored(measured.join(labelled(labels, "quality", held_out, max_examples), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5))), "quality-examples")
    model = None if examples.isEmpty() else fit_quality(examples)

    def score(batches):
        for batch in batches:
            lists = batch["statistics"]
            values = lists.flatten().to_numpy().reshape(len(lists), -1)
            found = model.score(values) if model and len(values) else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return measured.mapInArrow(score, measured.select("doc_id").schema.add("score", "double")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    held_out = crc_fold(5) == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_scores(docs, labels, held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")
