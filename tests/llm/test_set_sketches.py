"""Near-copies by word pairs against comparisons of all texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from sparkbars.llm import set_sketches as ss
from sparkbars.llm.hashed_text import WordValues


def smallest_reachable(rows):
    """Component and set size of every row, by comparing every text with every other."""
    sets = [ss.shingles(t or "") for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), lowest[find(i)], d == lowest[find(i)]) for i, (d, _) in enumerate(rows))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**9)}"
    return words


def test_groups_equal_comparisons_of_all_texts(spark):
    """Made-up texts: chains of edits around the threshold, copies, short and empty ones."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f", "x\x85y z", "word " * 5_000]
    for _ in range(40):
        words = [f"w{rng.randint(0, 3_000)}" for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(rng.choice([1, 4, 12])):
            texts.append(rng.choice([" ", "\n"]).join(words).upper() if rng.random() < 0.2 else " ".join(words))
            words = edited(rng, words, rng.choice([0, 1, len(words) // 18, len(words) // 14]))
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows.append(rows[20])
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, size int").repartition(4)
    assert sorted(map(tuple, ss.group_near_copies(frame).collect())) == smallest_reachable(rows)


def test_many_near_copies_that_are_not_all_linked(spark):
    """Made-up variants of one text, each 80 % like it but not like most others."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(edited(rng, base, rng.choice([14, 18, 22])))) for i in range(1, 150)] + [(500, " ".join(base))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ss.group_near_copies(frame).collect())) == smallest_reachable(rows)


def test_rows_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert ss.group_near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = ss.group_near_copies(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], schema)).collect()
    assert sorted(map(str, rows)) == sorted(
        ["Row(doc_id=None, n_shingles=1, component_id=3, kept=False)", "Row(doc_id=3, n_shingles=1, component_id=3, kept=True)",
         "Row(doc_id=None, n_shingles=0, component_id=None, kept=True)"]
    )


def test_sketches_merge_and_estimate():
    codes = WordValues(ss._word_code)
    a = ss.shingle_codes(" ".join(f"w{i}" for i in range(1_000)), codes)
    b = ss.shingle_codes(" ".join(f"w{i}" for i in range(100, 1_100)), codes)
    small = a[:7]
    together = ss.sketches([a, b, small, np.union1d(a, b)])
    assert (np.maximum(together[0], together[1]) == together[3]).all()
    assert (ss.sketches([small])[0] == together[2]).all()
    assert ss.likely_similar(together[0], len(a), together[1], len(b))
    c = ss.shingle_codes(" ".join(f"w{i}" for i in range(500, 1_500)), codes)
    assert not ss.likely_similar(together[0], len(a), ss.sketches([c])[0], len(c))
