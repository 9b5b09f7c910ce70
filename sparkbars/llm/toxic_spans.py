"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is tagged clean or toxic. Hashed features of the word and the tag
before it give the odds; forward-backward sums over all taggings give every word's
marginal probability and, from the same sums, how likely any word of the document is
toxic. Words above one half form the offending spans.

Only whole documents carry labels, so training words are labelled first: in toxic
documents, the words whose spelling is common there and next to absent elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.hashed_text import BUCKETS, Adam, WordValues, bucket, labelled_sample, sigmoid
from sparkbars.llm.tables import whole_text
from sparkbars.sources.klines import read_table

WORD = re.compile(r"\w+")
CHAIN = 128  # words per chain; longer texts are several linked chains, so a batch needs this many steps
MIN_DOCUMENTS = 5  # toxic documents that a telling spelling must stand in
MIN_ODDS = 50.0  # how much more often than in clean ones
TRAINING_ROWS = 3000  # labelled documents that the field is fitted on
HARD_ZERO = -25.0  # log-odds of a document without any toxic mass


def spellings(word: str) -> list[str]:
    """Features of a word: itself, and its start and end, which words built on one stem share."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n), *(f"-{word[-n:]}" for n in (4, 6) if len(word) > n)]


@dataclass
class Chains:
    """Word values of many texts laid out step by step: first all first words, then all second words."""

    place: np.ndarray  # of each word, in text order
    width: np.ndarray  # chains still running at each step
    start: np.ndarray  # where each step begins
    text_of: np.ndarray  # text of each chain, longest chain first
    parts: list[np.ndarray]  # first chains of all texts, then second chains where there are any; longest text first


def lay_out(lengths: np.ndarray) -> Chains:
    pieces = -(-lengths // CHAIN)
    text_of = np.repeat(np.arange(len(lengths)), pieces)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    number = np.arange(len(text_of)) - first
    size = np.minimum(CHAIN, lengths[text_of] - number * CHAIN)
    order = np.argsort(-size, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    width = np.array([(size > t).sum() for t in range(size.max(initial=0))], dtype=int)
    start = np.cumsum(width) - width
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    longest = np.argsort(-pieces, kind="stable")
    heads = (np.cumsum(pieces) - pieces)[longest]
    parts = [rank[heads[: np.searchsorted(-pieces[longest], -k)] + k] for k in range(pieces.max(initial=0))]
    return Chains(start[step] + np.repeat(rank, size), width, start, text_of[order], parts)


@dataclass
class Tagger:
    """The fitted field: feature weights, log weights of the tag changes, and the score's scale."""

    weights: np.ndarray
    moves: np.ndarray  # clean to toxic, toxic to clean, toxic to toxic
    scale: np.ndarray  # intercept, mass, text length

    def word_value(self, word: str) -> float:
        return float(sum(self.weights[bucket(f)] for f in spellings(word)))

    def forward(self, lift: np.ndarray, chains: Chains, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Toxic probability and mass at each word given those up to it, then at each chain's end and over all of it.

        `before` is the probability that the word before each chain is toxic.
        """
        into, out, stay = np.exp(self.moves)
        ahead, total = np.empty_like(lift), np.empty_like(lift)
        log_mass, toxic = np.zeros(len(before)), before.copy()
        for s, n in zip(chains.start, chains.width, strict=True):
            at, p = slice(s, s + n), toxic[:n]
            hit = lift[at] * (into * (1 - p) + stay * p)
            total[at] = 1 - p + out * p + hit
            log_mass[:n] += np.log(total[at])
            ahead[at] = toxic[:n] = hit / total[at]
        return ahead, total, toxic, log_mass

    def borders(self, lift: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its text says about the word before each chain and about its last word.

        A chain maps the tag before it to the tag at its end, with two masses for each. These
        maps are handed on along the text, so cutting a text changes nothing.
        """
        before, after = np.zeros(len(chains.text_of)), np.ones((len(chains.text_of), 2))
        if len(chains.parts) < 2:
            return before, after
        ends, masses = zip(*(self.forward(lift, chains, np.full(len(before), tag))[2:] for tag in (0.0, 1.0)), strict=True)
        gain = np.exp(np.column_stack(masses) - np.maximum(*masses)[:, None])
        end = np.column_stack(ends)
        through = np.stack([gain * (1 - end), gain * end], axis=2)  # chain, tag before it, tag at its end
        links = [(left[: len(right)], right) for left, right in pairwise(chains.parts)]
        for left, right in links:
            clean, toxic = ((1 - before[left])[:, None] * through[left, 0] + before[left][:, None] * through[left, 1]).T
            before[right] = toxic / (clean + toxic)
        for left, right in reversed(links):
            clean, toxic = (through[right] * after[right][:, None, :]).sum(axis=2).T
            after[left] = np.column_stack([clean, toxic]) / ((1 - before[right]) * clean + before[right] * toxic)[:, None]
        return before, after

    def marginals(self, values: np.ndarray, chains: Chains, pairs: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Each word's toxic probability, each chain's log mass, and expected tag changes if asked for.

        The tagging without any toxic word has weight 1, so the mass is 1 over its probability.
        """
        into, out, stay = np.exp(self.moves)
        lift = np.empty_like(values)
        lift[chains.place] = np.exp(np.clip(values, -30, 30))
        before, after = self.borders(lift, chains)
        ahead, total, _, log_mass = self.forward(lift, chains, before)
        clean_after, toxic_after = after.T.copy()
        marginal = np.empty_like(lift)
        changes = np.zeros(3)
        for t in range(len(chains.width) - 1, -1, -1):
            s, n = chains.start[t], chains.width[t]
            at = slice(s, s + n)
            c, x = clean_after[:n], toxic_after[:n]
            marginal[at] = ahead[at] * x
            if pairs:
                p = ahead[chains.start[t - 1] : chains.start[t - 1] + n] if t else before[:n]
                hit = lift[at] * x / total[at]
                changes += ((1 - p) * into * hit).sum(), (p * out * c / total[at]).sum(), (p * stay * hit).sum()
            hit = lift[at] * x
            clean_after[:n], toxic_after[:n] = (c + into * hit) / total[at], (out * c + stay * hit) / total[at]
        return marginal[chains.place], log_mass, changes if pairs else None

    def tag(self, values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic probability of each word, and log mass of each text."""
        chains = lay_out(lengths)
        marginal, log_mass, _ = self.marginals(values, chains)
        return marginal, np.bincount(chains.text_of, log_mass, len(lengths))

    def score(self, mass: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return sigmoid(score_inputs(mass, lengths) @ self.scale)


def score_inputs(mass: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    odds = np.log(np.maximum(np.expm1(np.minimum(mass, 50)), np.exp(HARD_ZERO)))
    return np.column_stack([np.ones(len(mass)), odds, np.log1p(lengths)])


def label_words(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Spellings that mark a word of a toxic document as toxic."""
    counts, spelled = (Counter(), Counter()), {w: spellings(w) for words in texts for w in words}
    for words, y in zip(texts, toxic, strict=True):
        counts[y].update({f for w in set(words) for f in spelled[w]})
    ratio = max((toxic == 0).sum(), 1) / max((toxic == 1).sum(), 1)
    return {f for f, n in counts[1].items() if n >= MIN_DOCUMENTS and n * ratio >= MIN_ODDS * (counts[0][f] + 0.5)}


def fit(sample: pd.DataFrame, steps: int = 40) -> Tagger:
    """Fit the field on texts with a grade of 0 (clean) or 1 (toxic)."""
    texts = [[w.lower() for w in WORD.findall(t)] for t in sample["text"]]
    toxic = sample["grade"].to_numpy(dtype=int)
    tagger = Tagger(np.zeros(BUCKETS), np.array([-4.0, 0.0, 0.0]), np.array([0.0, 1.0, 0.0]))
    lengths = np.array([len(w) for w in texts], dtype=int)
    if not lengths.sum():
        tagger.scale[:] = HARD_ZERO, 0, 0
        return tagger
    telling = label_words(texts, toxic)
    codes, vocabulary = pd.factorize(np.array([w for words in texts for w in words], dtype=object))
    listed = [[bucket(f) for f in spellings(w)] for w in vocabulary]
    owner = np.repeat(np.arange(len(listed)), [len(x) for x in listed])
    features = np.concatenate(listed).astype(int)
    marked = np.array([any(f in telling for f in spellings(w)) for w in vocabulary])
    tags = (marked[codes] & (np.repeat(toxic, lengths) == 1)).astype(float)

    chains = lay_out(lengths)
    before = np.concatenate([[0.0], tags[:-1]])
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    seen = np.array([((1 - before) * tags).sum(), (before * (1 - tags)).sum(), (before * tags).sum()])
    observed = np.bincount(codes, tags, len(vocabulary))
    optimiser, scale = Adam(0.4), 1 / max(len(texts), 1)
    for _ in range(steps):
        values = np.bincount(owner, tagger.weights[features], len(vocabulary))
        marginal, _, changes = tagger.marginals(values[codes], chains, pairs=True)
        surplus = np.bincount(codes, marginal, len(vocabulary)) - observed
        slope = np.bincount(features, surplus[owner], BUCKETS) * scale + 1e-5 * tagger.weights
        optimiser.step({"weights": tagger.weights, "moves": tagger.moves}, {"weights": slope, "moves": (changes - seen) * scale + 1e-3 * tagger.moves})

    values = np.bincount(owner, tagger.weights[features], len(vocabulary))
    _, mass = tagger.tag(values[codes], lengths)
    inputs = score_inputs(mass, lengths)
    optimiser = Adam(0.05)
    for _ in range(3000):  # a logistic regression; the small penalty keeps it finite where the classes part cleanly
        surplus = sigmoid(inputs @ tagger.scale) - toxic
        optimiser.step({"scale": tagger.scale}, {"scale": inputs.T @ surplus / len(texts) + 1e-4 * tagger.scale})
    return tagger


def toxicity(spark: SparkSession, tagger: Tagger) -> Callable[[Column], Column]:
    """A column function from whole texts to a struct of `score` (0 to 1) and toxic `spans`."""
    shared = spark.sparkContext.broadcast(tagger)  # one weight per feature bucket

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = shared.value
        value = WordValues(tagger.word_value)
        for batch in batches:
            # A thousand texts at a time bound the memory that their words take.
            parts = [tag_texts(batch.iloc[at : at + 1000], tagger, value) for at in range(0, len(batch), 1000)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"score": [], "spans": []})

    return tagged


def tag_texts(texts: pd.Series, tagger: Tagger, value: WordValues) -> pd.DataFrame:
    listed = [np.array([value[w.lower()] for w in WORD.findall(t)], dtype=float) for t in texts]
    lengths = np.array([len(x) for x in listed], dtype=int)
    marginal, mass = tagger.tag(np.concatenate(listed), lengths)
    found = np.concatenate([[0], np.cumsum(marginal >= 0.5)])
    ends = np.cumsum(lengths)
    spans = [
        toxic_runs(t, marginal[e - n : e]) if found[e] > found[e - n] else [] for t, e, n in zip(texts, ends, lengths, strict=True)
    ]
    return pd.DataFrame({"score": tagger.score(mass, lengths), "spans": spans})


def score_documents(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every whole text and list its toxic spans.

    `documents` has doc_id and text; other columns are ignored. Returns doc_id, `score`
    (0 to 1) and `spans`, the code-point offsets (end exclusive) of runs of toxic words.
    A NULL text counts as empty; texts without words have no spans and the score that
    goes with no evidence.
    """
    tagged = toxicity(documents.sparkSession, tagger)
    return documents.select("doc_id", tagged(whole_text()).alias("found")).select("doc_id", "found.score", "found.spans")


def toxic_runs(text: str, marginal: np.ndarray) -> list[dict[str, int]]:
    """Spans from the first to the last word of each run of toxic words."""
    runs: list[dict[str, int]] = []
    joined = False
    for word, p in zip(WORD.finditer(text), marginal, strict=True):
        start, end = word.span()
        if p < 0.5:
            joined = False
        elif joined:
            runs[-1]["end"] = end
        else:
            runs.append({"start": start, "end": end})
            joined = True
    return runs


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Fit on labelled documents outside the held-out fifth (by a checksum of doc_id)."""
    learnable = labels.filter(~held_out(F.col("doc_id")))
    return fit(labelled_sample(documents, learnable, F.col("toxic"), TRAINING_ROWS))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    documents = read_table(spark, sf_dir, "documents")
    tagger = fit_on_labels(documents, read_table(spark, sf_dir, "labels"))
    return score_documents(documents, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
