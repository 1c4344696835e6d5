"""Quality grades by ordinal regression on hashed text features.

One weight per feature places a text on a scale; ordered thresholds cut the
scale into grades.  So every rating above a grade teaches the same weights,
and a text gets a probability for each grade: the expected grade ranks texts,
and the chance of at least a given grade selects them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.labelled import held_out, training_sample
from transitkit.llm.rows import kept_in_process, read_documents

FEATURES = 1 << 15
#: Documents per grade that the model learns from.
TRAINING_DOCUMENTS = 2500
KEEP_FROM = 0.5

_SHAPES = [(re.compile("[A-ZÀ-ÖØ-Þ]"), "A"), (re.compile("[a-zà-öø-ÿ]"), "a"), (re.compile("[0-9]"), "9"), (re.compile(r"(.)\1+"), r"\1")]


class HashedText(dict):
    """Feature numbers of words, remembered for up to ``limit`` words: the word
    itself in the upper half, its shape (case, digits, marks) in the lower."""

    limit = 200_000

    def __missing__(self, word: str) -> int:
        shape = word[:40]
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        half = FEATURES // 2
        number = (half + xxhash.xxh32_intdigest(word.strip(".,;:!?").lower()) % half) * FEATURES + 64 + xxhash.xxh32_intdigest(shape) % (half - 64)
        if len(self) >= self.limit:
            self.clear()
        self[word] = number
        return number

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and values of a text's features.  The first 64 numbers are
        for length, repetition and line structure in steps."""
        words = text.split()
        n = len(words)
        both = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=n)
        word, shape = both // FEATURES, both % FEATURES
        parts = []
        for numbers, share in ((word, 0.5), (shape, 1.0)):
            at, count = np.unique(numbers, return_counts=True)
            value = np.log1p(count)
            parts.append((at, share * value / max(1e-9, float(np.sqrt((value ** 2).sum())))))
        again = float((both[1:] == both[:-1]).mean()) if n > 1 else 0.0
        varied = len(parts[0][0]) / n if n else 0.0
        per_line = n / (text.count("\n") + 1)
        steps = [0, 1 + min(12, n.bit_length()), 16 + int(again * 9.99), 28 + int(varied * 9.99), 40 + min(12, int(per_line).bit_length())]
        return (np.concatenate([steps, parts[0][0], parts[1][0]]).astype(np.int32),
                np.concatenate([np.full(len(steps), 0.5), parts[0][1], parts[1][1]]).astype(np.float32))


@dataclass
class OrdinalModel:
    """P(grade > k) = 1 / (1 + exp(cuts[k] - place)), ``place`` being the
    text's weighted features."""
    grades: list[int]
    weights: np.ndarray
    cuts: np.ndarray

    def tails(self, place: np.ndarray) -> np.ndarray:
        """Chance of each grade but the lowest, or a higher one, per text."""
        return 1 / (1 + np.exp(np.clip(self.cuts - place[:, None], -30, 30)))


def fit_ordinal(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 200, pull: float = 2e-5) -> OrdinalModel:
    """Cumulative-link regression by gradient steps; each grade weighs the same."""
    grades, y = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades.tolist() or [0], np.zeros(FEATURES, np.float32), np.zeros(max(0, len(grades) - 1)))
    at = np.concatenate([t[0] for t in texts])
    value = np.concatenate([t[1] for t in texts])
    row = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    share = 1 / (len(grades) * np.bincount(y)[y])
    model = OrdinalModel(grades.tolist(), np.zeros(FEATURES), np.linspace(-1, 1, len(grades) + 1)[1:-1])
    speed, cut_speed = np.full(FEATURES, 1e-8), np.full(len(grades) - 1, 1e-8)
    for _ in range(rounds):
        place = np.bincount(row, model.weights[at] * value, len(texts))
        # a grade's chance is the difference of two tails; the slope of its logarithm
        tail = np.column_stack([np.ones(len(y)), model.tails(place), np.zeros(len(y))])
        each = np.arange(len(y))
        upper, lower = tail[each, y], tail[each, y + 1]
        slope = share * (upper + lower - 1)                      # of the loss, by ``place``
        chance = np.maximum(upper - lower, 1e-9)
        by_cut = np.zeros(len(grades) - 1)
        np.add.at(by_cut, y[y > 0] - 1, (share * upper * (1 - upper) / chance)[y > 0])
        inner = y < len(grades) - 1
        np.add.at(by_cut, y[inner], -(share * lower * (1 - lower) / chance)[inner])
        by_weight = np.bincount(at, value * slope[row], FEATURES) + pull * model.weights
        speed += by_weight ** 2
        cut_speed += by_cut ** 2
        model.weights -= 0.5 * by_weight / np.sqrt(speed)
        model.cuts = np.sort(model.cuts - 0.1 * by_cut / np.sqrt(cut_speed))
    model.weights = model.weights.astype(np.float32)
    return model


def fit(sample: DataFrame) -> OrdinalModel:
    """Learn from the ``text`` and ordered ``label`` of a bounded sample; its
    features, not its texts, go to the driver."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = HashedText()
        for batch in batches:
            found = [hashed.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes() for a, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary()),
                                              batch.column(1)], names=["at", "value", "label"])
    rows = sample.select("text", "label").mapInArrow(features, "at binary, value binary, label int").toLocalIterator()
    texts, labels = [], []
    for r in rows:
        texts.append((np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32)))
        labels.append(r["label"])
    return fit_ordinal(texts, np.array(labels, dtype=np.int64))


def grade(model: OrdinalModel) -> Column:
    """Struct of the expected ``grade`` of the column ``text`` and its ``tails``."""
    @F.pandas_udf("grade double, tails array<double>")
    def graded(texts: pd.Series) -> pd.DataFrame:
        hashed = kept_in_process("hashed text", HashedText)
        place = np.array([float(model.weights[at] @ value) for at, value in map(hashed.features, texts)])
        tails = model.tails(place)
        return pd.DataFrame({"grade": model.grades[0] + tails @ np.diff(model.grades), "tails": list(tails)})
    return graded(F.coalesce("text", F.lit("")))


def grade_documents(docs: DataFrame, model: OrdinalModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id, held_out, score, predicted, expected_grade, tails`` per row of ``docs``.

    ``score`` is the chance of the highest grade; ``predicted`` is 1, keep the
    document, from ``keep_from`` on.  NULL texts are graded as empty ones, and
    rows delivered twice come back twice; other columns are ignored.  A model
    that has seen fewer than two grades scores everything 1."""
    graded = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), grade(model).alias("g"))
    score = F.coalesce(F.try_element_at("g.tails", F.lit(-1)), F.lit(1.0))
    return graded.select("doc_id", "held_out", score.alias("score"), (score >= keep_from).cast("int").alias("predicted"),
                         F.col("g.grade").alias("expected_grade"), F.col("g.tails").alias("tails"))


def quality_grades(spark: SparkSession, folder: str, per_value: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Quality of every document, learned from two thirds of the rated ones."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return grade_documents(docs, fit(training_sample(docs, labels, "quality", per_value)))
