"""Hashed text features and bounded samples of labelled documents."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.tables import whole_text

BUCKETS = 1 << 18
MAX_CACHED = 400_000


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


class WordValues(dict):
    """Values of words, worked out when first asked for; emptied when it grows too large."""

    def __init__(self, value: Callable[[str], float]) -> None:
        super().__init__()
        self.value = value

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_CACHED:
            self.clear()
        found = self.value(word)
        if len(word) <= 64:
            self[word] = found
        return found


def labelled_sample(documents: DataFrame, labels: DataFrame, grade: Column, rows: int) -> pd.DataFrame:
    """Up to `rows` whole texts with their `grade`, chosen by a hash of doc_id.

    Only the chosen ids are broadcast, so the documents are scanned and never shuffled.
    """
    chosen = (
        labels.select("doc_id", grade.alias("grade"))
        .filter(F.col("grade").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(rows)
    )
    texts = documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", "text", F.col("grade").cast("int").alias("grade")).toPandas().sort_values("doc_id", ignore_index=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, dtype=float)))


class Adam:
    """Gradient steps whose size adapts to each parameter."""

    def __init__(self, rate: float) -> None:
        self.rate, self.steps, self.moments = rate, 0, {}

    def step(self, parameters: dict[str, np.ndarray], gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, square = self.moments.setdefault(name, (np.zeros_like(gradient), np.zeros_like(gradient)))
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8
            parameters[name] -= self.rate * mean / (1 - 0.9**self.steps) / scale
