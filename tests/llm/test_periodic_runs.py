"""Periodic runs against a search word by word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from sparkbars.llm.periodic_runs import CommonExtensions, find_periodic_runs, summarize_runs


def runs_word_by_word(words):
    """Every maximal stretch of 24 words and three periods or more: (start, period, length)."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def repetitive_text(rng):
    """Made up: random words, with stretches said over and over."""
    words = []
    while len(words) < rng.choice([0, 10, 30, 100, 400]):
        if words and rng.random() < 0.3:
            cycle = words[-rng.randint(1, min(len(words), 25)) :]
            words += (cycle * 90)[: rng.randint(1, 90)]
        else:
            words.append(f"w{rng.randint(1, rng.choice([1, 3, 50]))}")
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_and_kept_words_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a" * 50, "a " * 23, "a " * 24, "é b " * 30, "A a " * 12, *(repetitive_text(rng) for _ in range(400))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # Rows repeated with their id, a row without an id, and columns named like the result's.
    frame = spark.createDataFrame([*rows, rows[5], (None, "b " * 30, None, None)], "doc_id long, text string, runs string, length int").repartition(3)
    found = find_periodic_runs(frame)
    assert found.count() == len(texts) + 2
    seen = 0
    summary = {r.doc_id: r for r in summarize_runs(found).collect()}
    for r in found.collect():
        text = (texts[r.doc_id] or "") if r.doc_id is not None else "b " * 30
        words = text.encode().split()
        expected = runs_word_by_word(words)
        seen += len(expected)
        assert [(x.start, x.period, x.length) for x in r.runs] == expected
        dropped = {i for start, q, length in expected for i in range(start + q, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.collapsed.encode() == kept
        s = summary[r.doc_id]
        assert s.n_runs == len(expected)
        assert s.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert s.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, q, n in expected).encode()).hexdigest()
        best = min(expected, key=lambda x: (-x[2] / x[1], x[0], x[1]), default=(None, None, None))
        assert (s.start, s.period, s.length) == best
        assert s.exponent_milli == (None if best[0] is None else 1000 * best[2] // best[1])
    assert seen > 100


def test_common_extensions_equal_comparisons_word_by_word():
    rng = np.random.default_rng(3)
    for size in (1, 2, 30, 700):
        words = np.append(np.resize(rng.integers(1, 3, size // 3 + 1), size), 9)
        i, j = rng.integers(0, len(words), (2, 2_000))
        i, j = i[i != j], j[i != j]
        expected = [next(k for k in range(len(words)) if words[a + k : a + k + 1].tolist() != words[b + k : b + k + 1].tolist()) for a, b in zip(i, j, strict=True)]
        assert CommonExtensions(words)(i, j).tolist() == expected


def test_very_long_and_empty_inputs(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_periodic_runs(empty).count() == 0
    long = spark.createDataFrame([(1, "x y z " * 50_000)], "doc_id int, text string")
    assert [tuple(x) for x in find_periodic_runs(long).first().runs] == [(0, 150_000, 3)]
