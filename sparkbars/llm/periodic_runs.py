"""Stretches of text that repeat themselves word by word, and the text without the repetitions.

A run is a stretch of words with a period: words that far apart are identical. Runs show on a
grid: whatever its start, a run of period q holds a grid position whose word recurs q words on.
From there the common extension of the two positions gives the end of the run, and a search
over extensions its start.

How far two positions agree is answered without comparing them word by word. Only the suffixes
at positions of a difference cover are sorted. Any two positions reach such a pair after a few
equal words, and the least common prefix between the two in sorted order gives the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.tables import whole_text

MIN_WORDS = 24
MIN_PERIODS = 3
GROUP_WORDS = 60_000  # short texts are searched together, up to so many words

COVER = 21
SAMPLED = np.array([0, 1, 4, 14, 16])  # every distance modulo 21 is the difference of two of these
_IN_COVER = np.isin(np.arange(2 * COVER) % COVER, SAMPLED)
# For two positions modulo 21: how many words on both lie in the cover.
TO_COVER = np.array([[np.argmax(_IN_COVER[a : a + COVER] & _IN_COVER[b : b + COVER]) for b in range(COVER)] for a in range(COVER)])
PLACE = np.searchsorted(SAMPLED, np.arange(COVER))


def _split_ties(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order the tied suffixes of each rank by `key`; returns those that are still tied.

    A rank is the place of the first suffix of its group in sorted order.
    """
    order = np.lexsort((key, rank[tied]))
    tied, key = tied[order], key[order]
    group = rank[tied]
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    new = new_group | np.concatenate([[True], key[1:] != key[:-1]])
    at = np.arange(len(tied))
    rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(tied)))
    return tied[np.repeat(sizes, sizes) > 1]


class CommonExtensions:
    """How many words agree from two positions on.

    `words` are positive numbers; the text (each text, if several follow one another) ends
    with a number that occurs once, so no answer reaches past it.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate([words, np.zeros(COVER + 1, dtype=np.int64)])
        starts = (np.arange(0, len(words), COVER)[:, None] + SAMPLED).ravel()
        starts = starts[starts < len(words)]
        rank, tied = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
        for at in range(0, COVER, 2):
            if len(tied):
                second = self.words[starts[tied] + at + 1] if at + 1 < COVER else 0
                tied = _split_ties(rank, tied, (self.words[starts[tied] + at] << 32) | second)
        levels = [rank.copy()]  # equal at level k: the first 21 * 2**k words agree
        while len(tied):
            tied = _split_ties(rank, tied, rank[tied + (len(SAMPLED) << (len(levels) - 1))])
            levels.append(rank.copy())
        self.rank = rank
        order = np.argsort(rank)
        a, b, common = order[:-1], order[1:], np.zeros(max(len(order) - 1, 0), dtype=np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][a] == levels[k][b]
            common += same * (COVER << k)
            a, b = a + same * (len(SAMPLED) << k), b + same * (len(SAMPLED) << k)
        common += self._compare(starts[a], starts[b], np.full(len(a), COVER))
        # Least values over spans of 2**k neighbours in sorted order.
        self.least = np.zeros((max(len(common), 1).bit_length(), len(common)), dtype=np.int32)
        self.least[0] = common
        for k in range(1, len(self.least)):
            half = 1 << (k - 1)
            self.least[k] = self.least[k - 1]
            self.least[k, : len(common) - half] = np.minimum(self.least[k - 1, :-half], self.least[k - 1, half:])

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, `most` (21 or fewer) at most."""
        same, going = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for k in range(COVER):
            going = going[most[going] > k]
            going = going[self.words[i[going] + k] == self.words[j[going] + k]]
            if not len(going):
                break
            same[going] += 1
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        few = TO_COVER[i % COVER, j % COVER]
        same = self._compare(i, j, few)
        on = np.flatnonzero(same == few)
        a, b = (self.rank[p // COVER * len(SAMPLED) + PLACE[p % COVER]] for p in (i[on] + few[on], j[on] + few[on]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        k = np.frexp((high - low).astype(float))[1] - 1
        same[on] += np.minimum(self.least[k, low], self.least[k, high - (1 << k)])
        return same


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All maximal runs as rows of start, length and smallest period, by start, then period.

    `words` is as for :class:`CommonExtensions`, and its longest text has `longest` words.
    """
    at, periods = [], []
    for q in range(1, longest // MIN_PERIODS + 1):
        gap = max((MIN_PERIODS - 1) * q, MIN_WORDS - q)
        hits = np.flatnonzero(words[: len(words) - q : gap] == words[q::gap]) * gap
        if len(hits):
            at.append(hits)
            periods.append(np.full(len(hits), q))
    if not at:
        return np.zeros((0, 3), dtype=np.int64)
    i, q = np.concatenate(at), np.concatenate(periods)
    extension = CommonExtensions(words)
    ahead = extension(i, i + q)

    def agrees(start: np.ndarray) -> np.ndarray:
        """Whether the words from `start` up to i recur q words on."""
        inside = np.maximum(start, 0)
        return (start >= 0) & (extension(inside, inside + q) >= i - start)

    # Enough words must agree before and after the grid position together.
    enough = agrees(np.minimum(i, i + ahead + q - np.maximum(MIN_WORDS, MIN_PERIODS * q)))
    i, q, ahead = i[enough], q[enough], ahead[enough]
    gap = np.maximum((MIN_PERIODS - 1) * q, MIN_WORDS - q)
    first = ~agrees(i - gap)  # else the grid position before this one shows the same run
    i, q, ahead, gap = i[first], q[first], ahead[first], gap[first]
    low, high = np.maximum(i - gap, -1), i.copy()  # the run starts after low, at high or before
    while (high - low > 1).any():
        middle = (low + high) // 2
        good = agrees(middle) | (middle == high)
        high, low = np.where(good, middle, high), np.where(good, low, middle)
    runs = np.column_stack([high, i + ahead + q - high, q])
    runs = runs[np.lexsort((q, runs[:, 1], high))]
    # A stretch also has the multiples of its period: the smallest one counts.
    fresh = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]) if len(runs) else np.zeros(0, dtype=bool)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(texts: list[bytes]) -> Iterator[list[int]]:
    """Texts of similar length together, so that one search serves many short ones."""
    group: list[int] = []
    size = 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if group and (size + len(texts[i]) > 6 * GROUP_WORDS or len(texts[i]) > 2 * len(texts[group[0]]) + 500):
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    if group:
        yield group


def collapse(texts: list[bytes]) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """Each text's number, its runs, and its words without those that repeat a run's first period."""
    for group in _groups(texts):
        unused = count(1)
        numbers: defaultdict[bytes, int] = defaultdict(unused.__next__)
        split, parts, offsets = [], [], [0]
        for i in group:
            words = texts[i].split()  # of bytes, this splits at the six ASCII blanks only
            parts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
            parts.append(np.array([next(unused)]))
            split.append(words)
            offsets.append(offsets[-1] + len(words) + 1)
        joined = np.concatenate(parts)
        runs = find_runs(joined, max(map(len, split)))
        repeats = np.zeros(len(joined) + 1, dtype=np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(repeats) == 0
        bounds = np.searchsorted(runs[:, 0], offsets)
        for place, i in enumerate(group):
            own = runs[bounds[place] : bounds[place + 1]] - [offsets[place], 0, 0]
            words = compress(split[place], kept[offsets[place] : offsets[place + 1]]) if len(own) else split[place]
            yield i, [dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()], b" ".join(words)


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of every whole text, and the text with each run cut to its first period.

    `documents` has doc_id and text; other columns are ignored. Words lie between ASCII blanks
    and count from 0. A run has at least 24 words and three periods, and cannot be extended.
    Returns one row per input row: doc_id, `runs` (start, length, period; by start, then
    period) and `collapsed`, the words that stay, joined by single spaces. NULL counts as
    empty; texts without a run keep all their words.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at : at + 2_000]
                found = sorted(collapse([t.encode() for t in part["text"]]), key=lambda row: row[0])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "runs": [f[1] for f in found], "collapsed": [f[2].decode() for f in found]})

    texts = documents.select("doc_id", whole_text().alias("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(searched, f"doc_id {doc_id}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per row of :func:`find_periodic_runs`: its most repetitive run, and digests of all runs and of the kept words.

    The best run has the greatest length by period; ties go to the smallest start, then period.
    A text without runs has NULL there.
    """
    best = F.array_max(
        F.transform(
            "runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
        )
    )
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = found.withColumn("best", best)
    return ranked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
