"""Subword encoding and decoding with a weighted finite-state transducer.

A SentencePiece model is compiled into three parts: the normaliser (spaces become
visible marks, one is put in front), the pieces as arcs from character strings to ids,
and a byte fallback for characters that no piece covers. Composed with a text this
gives a lattice, and its shortest path in the tropical semiring (costs add up along a
path, the least sum wins) is the encoding.

For unigram models an arc costs its piece's negative log-probability. For merge-based
(BPE) models the path must also be one that merging can produce: two pieces may follow
each other only if no merge across their border comes before the merges that built
them. That condition is part of the states, so the path equals the merge result.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.tables import whole_text
from sparkbars.sources.klines import read_table

MARK = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
BYTES_COST = 1e6  # of a character spelled in bytes: dearer than any pieces
MAX_CACHED = 300_000  # entries of each cache that a Python worker keeps


class PieceTransducer:
    """The compiled model. Decoding an encoding gives back the text."""

    def __init__(self, model: bytes, merges: bool = True) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        if source.normalize("ﬁ Å  a") != f"{MARK}ﬁ{MARK}Å{MARK}{MARK}a":
            raise ValueError("only models that keep characters as they are can be compiled")
        ids = range(source.get_piece_size())
        self.text_of = [source.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {self.text_of[i]: i for i in plain}
        self.cost = {self.text_of[i]: -source.get_score(i) for i in plain}
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Bytes above ASCII decode to lone surrogates first, which then join to characters.
        for byte, i in enumerate(self.byte_ids):
            self.text_of[i] = bytes((byte,)).decode("ascii", "surrogateescape")
        self.merges = merges
        self.longest = max(map(len, self.ids))
        self.starts: dict[str, bool] = {}  # every beginning of a piece, and whether it is a piece itself
        for piece in self.ids:
            for end in range(1, len(piece)):
                self.starts.setdefault(piece[:end], False)
            self.starts[piece] = True
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces must not run across a space")
        # No piece spans these borders, so the shortest path is the sum of those between them:
        # line ends, the start of a run of spaces, and a sign right after a letter.
        joined = "\n".join(self.ids)
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in self.ids))
        signs = "".join(re.escape(c) for c in string.punctuation if not re.search(rf"[^\W\d_]{re.escape(c)}", joined))
        after_letters = rf"{MARK}?[^\W\d_]+(?=[{signs}])|" if signs else ""
        self.words = re.compile(after_letters + (f"[{alone}]|" if alone else "") + f"{MARK}*[^{MARK}{alone}]+|{MARK}+")
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}  # paths of words; the older half goes when it is full
        self.older: dict[str, tuple[int, ...]] = {}

    def forget(self) -> None:
        """Empty the caches; the compiled model stays."""
        for cache in (self.follows, self.known, self.older):
            cache.clear()

    def built_from(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives `piece`; None for a single character."""
        if piece not in self.parts:
            symbols = list(piece)
            while len(symbols) > 2:
                costs = [self.cost.get(a + b, np.inf) for a, b in zip(symbols, symbols[1:], strict=False)]
                at = int(np.argmin(costs))
                if costs[at] == np.inf:
                    break
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            self.parts[piece] = (symbols[0], symbols[1]) if len(symbols) == 2 else None
        return self.parts[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined strings leaves `left` and `right` as they are."""
        pair = (left, right)
        if pair not in self.follows:
            ends, starts = [left], [right]  # what touches the border, from the whole piece down to one character
            while (parts := self.built_from(ends[-1])) is not None:
                ends.append(parts[1])
            while (parts := self.built_from(starts[-1])) is not None:
                starts.append(parts[0])
            i, j, free = len(ends) - 1, len(starts) - 1, True
            while free:
                across = self.cost.get(ends[i] + starts[j], np.inf)
                grow_left = self.cost[ends[i - 1]] if i else np.inf
                grow_right = self.cost[starts[j - 1]] if j else np.inf
                # Of equal merges the leftmost comes first.
                free = across == np.inf or across >= grow_left or across > grow_right
                if not free or not (i or j):
                    break
                if grow_left <= grow_right:
                    i -= 1
                else:
                    j -= 1
            if len(self.follows) >= MAX_CACHED:
                self.follows.clear()
            self.follows[pair] = free
        return self.follows[pair]

    def arcs(self, word: str, start: int) -> list[str]:
        """The pieces that begin at `start`, shortest first; a character that none begins with stands for its bytes."""
        found, end, starts = [], start + 1, self.starts
        while end <= len(word):
            piece = word[start:end]
            whole = starts.get(piece)
            if whole is None:
                break
            if whole:
                found.append(piece)
            end += 1
        return found if found and len(found[0]) == 1 else [word[start], *found]

    def merge_path(self, word: str) -> list[str]:
        """The path whose every border is allowed.

        Arcs weigh nothing or are barred here, so the first path to reach the end is a
        shortest one. Long pieces are tried first; a state that led nowhere is not tried again.
        """
        end, at, last, follows = len(word), 0, "", self.follows
        path, dead = [], set()
        choices = [self.arcs(word, 0)]
        while at < end:
            options = choices[-1]
            while options:
                piece = options.pop()
                free = not last or follows.get((last, piece))
                if (free or free is None and self.may_follow(last, piece)) and (not dead or (at + len(piece), piece) not in dead):
                    path.append(piece)
                    at += len(piece)
                    last = piece
                    if at < end:
                        choices.append(self.arcs(word, at))
                    break
            else:
                dead.add((at, last))
                choices.pop()
                at -= len(path.pop())
                last = path[-1] if path else ""
        return path

    def cheapest_path(self, word: str) -> list[str]:
        """The path with the least sum of arc costs."""
        best = [(0.0, 0)] + [(np.inf, 0)] * len(word)  # least cost up to each place, and where its last arc starts
        for start in range(len(word)):
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                price = self.cost.get(word[start:end], BYTES_COST if end == start + 1 else np.inf)
                if best[start][0] + price < best[end][0]:
                    best[end] = (best[start][0] + price, start)
        path, end = [], len(word)
        while end:
            path.append(word[best[end][1] : end])
            end = best[end][1]
        return path[::-1]

    def shortest_path(self, word: str) -> tuple[int, ...]:
        """Ids along the shortest path through the lattice of one word."""
        out: list[int] = []
        for piece in self.merge_path(word) if self.merges else self.cheapest_path(word):
            out += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return tuple(out)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        ids: list[int] = []
        known = self.known
        for word in self.words.findall(MARK + text.replace(" ", MARK)):
            path = known.get(word)
            if path is None:
                path = self.older.get(word) or self.shortest_path(word)
                if len(known) >= MAX_CACHED:
                    self.older, self.known = known, {}
                    known = self.known
                if len(word) <= 64:
                    known[word] = path
            ids += path
        return np.array(ids, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of an encoding."""
        listed = ids.tolist() if isinstance(ids, np.ndarray) else ids
        joined = "".join(map(self.text_of.__getitem__, listed))
        return joined.encode("utf-8", "surrogateescape").decode("utf-8", "replace").replace(MARK, " ")[1:]


@functools.lru_cache(maxsize=1)
def compiled(model: bytes, merges: bool) -> PieceTransducer:
    """The transducer of this Python worker, compiled once for all tasks that the worker gets."""
    return PieceTransducer(model, merges)


def read_model(folder: str | None = None) -> bytes:
    """The model file from `folder`, by default the one that TOKENIZER_DIR names. Read once, where the job is defined."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_batches(batches: Iterator[pd.DataFrame], transducer: PieceTransducer) -> Iterator[pd.DataFrame]:
    """Ids of all texts of one task. Later work in the same Python worker finds the memory of the caches free."""
    try:
        for batch in batches:
            for at in range(0, len(batch), 500):  # few texts at a time bound the memory that ids take
                part = batch.iloc[at : at + 500]
                ids = [transducer.encode(t) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "ids": ids,
                        "n_tokens": [len(i) for i in ids],
                        "restored": [transducer.decode(i) == t for i, t in zip(ids, part["text"], strict=True)],
                    }
                )
    finally:
        transducer.forget()


def encode_documents(documents: DataFrame, model: bytes, merges: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    `documents` has doc_id and text; other columns are ignored. Returns doc_id, `ids`,
    `n_tokens` and `restored`, whether decoding gave back the same text. It is false only
    for texts that hold the mark for spaces itself, which decodes to a space. A NULL text
    counts as empty and has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one model file

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from encode_batches(batches, compiled(shared.value, merges))

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(
        encode, "doc_id long, ids array<int>, n_tokens long, restored boolean"
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the round trip checked."""
    return encode_documents(read_table(spark, sf_dir, "documents"), read_model())
