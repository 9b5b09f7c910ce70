"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkbars.llm import collocations


def plain_collocations(rows, top=2_000):
    """All phrases counted one by one: rows of the result by language."""
    counts, n = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= 30 and len(p) > 1}
        covered = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        scored.sort()
        result += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(scored[:top])]
    return sorted(result)


def made_up_texts():
    """Made up: a few words at random, set phrases, odd blanks and marks."""
    rng = random.Random(2)
    words = ["a", "B", "é", "İx", "\x01", "a\x01", "to", "be", "x@y", "\x00", "ß"]
    rows = [(None, "en"), ("", None), ("a b " * 40_000, "en"), ("to be or not to be " * 40, None)]
    for i in range(1_500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", "\x85"]) for _ in range(rng.randint(0, 40)))
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    return rows + rows[5:8]


@pytest.mark.parametrize("budget", [1_000_000, 5_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, budget):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", budget)
    rows = made_up_texts()
    frame = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, phrase string").repartition(5)
    expected = plain_collocations(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations.find_collocations(frame).collect())) == expected


def test_only_the_best_are_kept(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = collocations.find_collocations(frame, top=7)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, top=7)
    assert {t for c, t in found.dtypes if c not in ("lang", "phrase")} == {"bigint"}


def test_documents_without_frequent_phrases(spark):
    for rows in ([], [(None, None), ("one two three", "en")]):
        assert collocations.find_collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
