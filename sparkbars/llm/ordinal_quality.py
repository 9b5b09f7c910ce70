"""Text quality from ordinal regression on graded ratings.

One weight vector over hashed text features gives each document a position on a single
scale; ordered thresholds cut that scale into grades (a cumulative-link model). All
grades share the weights, so rare ones are learned from their neighbours. A document
gets its expected grade and the probability of reaching the wanted grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.hashed_text import BUCKETS, Adam, WordValues, bucket, labelled_sample, sigmoid
from sparkbars.llm.tables import whole_text
from sparkbars.sources.klines import read_table

TRAINING_ROWS = 3000  # rated documents that the model is fitted on
MIN_DOCUMENTS = 5  # rated documents that a feature must stand in
LETTERS = re.compile(r"[^\W\d_]+")


def shape(word: str) -> str:
    """What a word looks like: letters become `a`, `A` (all capitals) or `Aa`, the rest stays."""
    return LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if m[0].isupper() and len(m[0]) > 1 else "Aa", word)[:12]


def word_bucket(word: str) -> int:
    return bucket("w " + word.lower())


def shape_bucket(word: str) -> int:
    return bucket("s " + shape(word))


def text_features(words: list[str]) -> list[int]:
    """Features of the whole text: how long it is, how much it repeats itself, how long its words are."""
    n = len(words)
    varied = round(10 * len(set(words)) / n**0.9) if n else -1
    width = round(sum(map(len, words)) / n) if n else -1
    return [bucket(f"length {int(np.log2(n + 1))}"), bucket(f"varied {min(varied, 12)}"), bucket(f"width {min(width, 15)}")]


@dataclass
class GradeModel:
    """Feature weights and the thresholds between neighbouring grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def readers(self) -> tuple[WordValues, WordValues]:
        """Weights of words and of their shapes, looked up once each."""
        return WordValues(lambda w: float(self.weights[word_bucket(w)])), WordValues(lambda w: float(self.weights[shape_bucket(w)]))

    def position(self, text: str, readers: tuple[WordValues, WordValues]) -> float:
        words = text.split()
        n = max(len(words), 1)
        named, shaped = (sum(map(r.__getitem__, words)) for r in readers)
        return (named + shaped) / n + float(self.weights[text_features(words)].sum())

    def tails(self, position: np.ndarray) -> np.ndarray:
        """Probability of each grade above the lowest, or a higher one."""
        return sigmoid(position[:, None] - self.thresholds[None, :])


def fit(sample: pd.DataFrame, steps: int = 200) -> GradeModel:
    """Fit on texts with an integer grade. With fewer than two grades nothing is learned."""
    grades, level = np.unique(sample["grade"].to_numpy(dtype=int), return_inverse=True)
    model = GradeModel(np.zeros(BUCKETS), np.zeros(max(len(grades) - 1, 0)), grades)
    if len(grades) < 2:
        return model
    features, shares, rows = [], [], []
    for row, text in enumerate(sample["text"]):
        words = text.split()
        n, whole = max(len(words), 1), text_features(words)
        named, often = np.unique(np.array([word_bucket(w) for w in words], dtype=int), return_counts=True)
        shaped, share = np.unique(np.array([shape_bucket(w) for w in words], dtype=int), return_counts=True)
        features += [named, shaped, whole]
        shares += [often / n, share / n, np.ones(len(whole))]
        rows.append(np.full(len(named) + len(shaped) + len(whole), row))
    features, shares, rows = map(np.concatenate, (features, shares, rows))
    common = (np.bincount(features, minlength=BUCKETS) >= MIN_DOCUMENTS)[features]  # the others tell only documents apart
    features, shares, rows = features[common], shares[common], rows[common]
    # Thresholds are a first one plus positive gaps, so they stay ordered.
    cuts = {"weights": model.weights, "first": np.zeros(1), "gaps": np.zeros(len(grades) - 2)}
    optimiser, n = Adam(0.1), len(sample)
    for _ in range(steps):
        model.thresholds = np.cumsum(np.concatenate([cuts["first"], np.exp(cuts["gaps"])]))
        position = np.bincount(rows, model.weights[features] * shares, n)
        # The probability of a grade is the difference of two tails; its log-likelihood has this slope.
        tail = np.column_stack([np.ones(n), model.tails(position), np.zeros(n)])
        dense = tail * (1 - tail)
        at = np.arange(n)
        likely = np.maximum(tail[at, level] - tail[at, level + 1], 1e-9)
        lower, upper = dense[at, level] / likely, dense[at, level + 1] / likely
        slope = (upper - lower) / n
        by_cut = np.array([(lower[level == k + 1].sum() - upper[level == k].sum()) / n for k in range(len(grades) - 1)])
        above = np.cumsum(by_cut[::-1])[::-1]
        optimiser.step(cuts, {
            "weights": np.bincount(features, slope[rows] * shares, BUCKETS) + 1e-5 * model.weights,
            "first": above[:1],
            "gaps": above[1:] * np.exp(cuts["gaps"]),
        })
    return model


def grade_documents(documents: DataFrame, model: GradeModel, wanted: int) -> DataFrame:
    """Grade every whole text.

    `documents` has doc_id and text; other columns are ignored. Returns doc_id,
    `expected_grade`, `tail_probability` (of grade `wanted` or better) and `selected`
    (a tail probability of at least one half). A NULL text counts as empty; an empty
    text is graded by its length alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        readers = model.readers()
        for batch in batches:
            position = np.array([model.position(t, readers) for t in batch["text"]], dtype=float)
            tails = np.column_stack([np.ones(len(batch)), model.tails(position)])
            at = int(np.searchsorted(model.grades, wanted))
            tail = tails[:, at] if at < len(model.grades) else np.zeros(len(batch))
            steps = np.diff(model.grades, prepend=0) if len(model.grades) else np.zeros(1)
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "expected_grade": tails @ steps, "tail_probability": tail, "selected": tail >= 0.5}
            )

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(
        grade, "doc_id long, expected_grade double, tail_probability double, selected boolean"
    )


def rating(quality: Column, toxic: Column) -> Column:
    """Grade of a judged document: 0 poorly made, 1 well made but toxic, 2 good."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).otherwise(quality + 1)


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely well made."""
    documents = read_table(spark, sf_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, sf_dir, "labels"), rating(F.col("quality"), F.col("toxic")), TRAINING_ROWS)
    return grade_documents(documents, fit(sample), wanted=1)
