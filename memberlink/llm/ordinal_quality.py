"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: all grades share one set of weights over hashed features of the
text, and ordered thresholds cut the resulting scale into grades. It gives the chance
of each grade or better, and so an expected grade, from which texts are selected.

Features are the text's words, their punctuation and letter case, and how varied its
words are for its length. The model is fitted on a bounded sample of rated texts. A null
text is empty.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlink.llm.labelled import is_held_out, labelled_sample
from memberlink.llm.tables import map_in_arrow

#: Texts of each grade to fit on at most.
TRAINING_TEXTS = 2_000
FEATURES = 1 << 16
ROUNDS = 150
#: Words whose weight a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W_]+")


@functools.lru_cache(100_000)
def _hashed(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def _word_features(word: str) -> list[int]:
    """The word without case and punctuation, its punctuation, and its case."""
    letters, marks = "".join(_LETTERS.findall(word)), _LETTERS.sub("", word)
    case = "upper" if letters.isupper() and len(letters) > 1 else "none" if not letters else "other"
    return [zlib.crc32(letters.lower().encode()) % FEATURES, _hashed("marks " + marks[:8]), _hashed("case " + case)]


def _variety_feature(words: list[str]) -> int:
    """Distinct words in tenths, for texts of like length."""
    return _hashed(f"variety {len(words).bit_length()} {10 * len(set(words)) // max(len(words), 1)}")


def _text_features(text: str) -> dict[int, float]:
    words = text.split()
    counts = Counter(feature for word in words for feature in _word_features(word))
    features = {feature: count / len(words) for feature, count in counts.items()}
    variety = _variety_feature(words)
    return features | {variety: features.get(variety, 0.0) + 1.0}


class OrdinalModel:
    """Shared weights and rising thresholds: ``P(grade >= k) = sigmoid(weights . features - thresholds[k - 1])``."""

    def __init__(self, sample: list[tuple[str, int]], n_grades: int, rate: float = 0.1, decay: float = 1e-5):
        features = [_text_features(text) for text, _ in sample]
        rows = np.repeat(np.arange(len(sample)), [len(f) for f in features])
        columns = np.fromiter((c for f in features for c in f), np.int64, len(rows))
        values = np.fromiter((v for f in features for v in f.values()), float, len(rows))
        reached = np.array([[grade >= k for k in range(1, n_grades)] for _, grade in sample], float).reshape(-1, n_grades - 1)
        self.weights, self.thresholds = np.zeros(FEATURES), np.linspace(-1.0, 1.0, n_grades - 1) if n_grades > 2 else np.zeros(1)
        squares, threshold_squares = np.full(FEATURES, 1e-8), np.full(n_grades - 1, 1e-8)
        for _ in range(ROUNDS if sample else 0):
            height = np.bincount(rows, values * self.weights[columns], len(sample))
            miss = (self._tails(height) - reached) / len(sample)
            gradient = np.bincount(columns, values * miss.sum(axis=1)[rows], FEATURES) + decay * self.weights
            squares += gradient * gradient
            self.weights -= rate * gradient / np.sqrt(squares)
            threshold_squares += miss.sum(axis=0) ** 2
            # Sorting keeps the thresholds in order.
            self.thresholds = np.sort(self.thresholds + rate * miss.sum(axis=0) / np.sqrt(threshold_squares))

    def _tails(self, heights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(self.thresholds - np.asarray(heights)[:, None]))

    def tails(self, texts: list[str | None], remembered: dict[str, float]) -> np.ndarray:
        """For each text the chance of grade 1 or better, 2 or better, and so on."""
        heights = []
        for text in texts:
            words = (text or "").split()
            total = 0.0
            for word in words:
                weight = remembered.get(word)
                if weight is None:
                    if len(remembered) >= REMEMBERED_WORDS:
                        remembered.clear()
                    weight = remembered[word] = float(self.weights[_word_features(word)].sum())
                total += weight
            heights.append(total / max(len(words), 1) + self.weights[_variety_feature(words)])
        return self._tails(np.array(heights))


def expected_grades(documents: DataFrame, grades: DataFrame, n_grades: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's ``expected_grade`` and ``tails``, the chances of each grade above 0 or better.

    ``grades`` has ``doc_id, grade``, with grades from 0 to ``n_grades - 1``.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(
        OrdinalModel(labelled_sample(texts, grades, TRAINING_TEXTS), n_grades))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[str, float] = {}
        for batch in batches:
            tails = shared.value.tails(batch.column("text").to_pylist(), remembered)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                                             names=["doc_id", "held_out", "expected_grade", "tails"])

    rows = texts.select("doc_id", is_held_out().alias("held_out"), "text")
    schema = rows.drop("text").schema.add("expected_grade", "double").add("tails", T.ArrayType(T.DoubleType()))
    return map_in_arrow(rows, grade, schema).withColumnRenamed("doc_id", id_column)
