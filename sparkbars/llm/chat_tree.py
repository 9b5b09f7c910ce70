"""Chat formatting as prefix trees.

Conversations that begin with the same turns share them: each turn is a node of a tree,
written once, depth first. Every node carries its position within the conversation and
the stretches of its ancestors that it may attend to, so one packed sequence trains all
its conversations as if each stood alone.

The template marks turns with ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Where a role or text holds something that looks like a mark, a backslash
is put into it, which reading takes out again.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PACK_TOKENS = 8192  # a longer sequence is closed; the next one repeats the turns that it needs
PACK_CONVERSATIONS = 2048
FILE_PACKS = 256  # sequences in a file, when they are saved
PIECE_CHARS = 100_000  # text is tokenized in pieces of at most this length

PACKS = (
    "ids array<int>, positions array<int>, "
    "nodes array<struct<start: int, end: int, parent: int, loss_start: int, loss_end: int, sees: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, leaf: int>>"
)
DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def escape(text: str) -> str:
    """Put a backslash into everything that looks like a mark, however many it holds already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line, so its line breaks are spelled out."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@functools.lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=known, special_tokens={START: len(known), END: len(known) + 1})


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file from `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_turn(role: str, text: str, tokens: tiktoken.Encoding) -> tuple[list[int], int, int]:
    """Ids of a formatted turn, and where the ids of its text begin and end."""
    mark = {name: tokens.encode_single_token(name) for name in (START, END)}
    ids = [mark[START], *tokens.encode_ordinary(escape_role(role) + "\n")]
    begin, whole = len(ids), escape(text)
    for at in range(0, len(whole), PIECE_CHARS):
        ids += tokens.encode_ordinary(whole[at : at + PIECE_CHARS])
    return [*ids, mark[END], *tokens.encode_ordinary("\n")], begin, len(ids)


class Pack:
    """One sequence under construction, with the branch that was written last."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.branch: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]], tokens: tiktoken.Encoding) -> None:
        """Write the turns that the last conversation does not share."""
        kept = 0
        while kept < min(len(turns), len(self.branch)) and self.branch[kept][0] == turns[kept]:
            kept += 1
        del self.branch[kept:]
        for role, text in turns[kept:]:
            parent = self.branch[-1][1] if self.branch else -1
            ids, begin, end = encode_turn(role, text, tokens)
            start = len(self.ids)
            sees, depth = [], 0
            if parent >= 0:
                above = self.nodes[parent]
                sees, depth = [dict(s) for s in above["sees"]], self.positions[above["end"] - 1] + 1
                if sees and sees[-1]["end"] == above["start"]:
                    sees[-1]["end"] = above["end"]
                else:
                    sees.append({"start": above["start"], "end": above["end"]})
            if role != TRAINED_ROLE:
                begin = end
            self.nodes.append({"start": start, "end": start + len(ids), "parent": parent, "loss_start": start + begin, "loss_end": start + end, "sees": sees})
            self.ids += ids
            self.positions += range(depth, depth + len(ids))
            self.branch.append(((role, text), len(self.nodes) - 1))
        self.conversations.append({"conv_id": conv_id, "leaf": self.branch[-1][1]})

    def full(self) -> bool:
        return len(self.ids) >= PACK_TOKENS or len(self.conversations) >= PACK_CONVERSATIONS

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({k: [v] for k, v in vars(self).items() if k != "branch"})


def format_conversations(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Pack all conversations into token sequences with shared beginnings.

    `conversations` has conv_id, turn, role and text; other columns are ignored. Rows are
    ordered by turn, ties by role and text. NULL roles and texts count as empty. Returns one row per
    sequence: token ids, positions, the tree's nodes (parent, trained stretch, and the
    ancestor stretches it attends to besides itself), and each conversation's last node.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary file
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # In the order of their turns' codes, conversations of one tree follow each other depth first.
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, now = tokenizer(shared.value), Pack()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                if now.full():
                    yield now.row()
                    now = Pack()
                now.add(conv_id, [(t["role"], t["text"]) for t in turns], tokens)
        if now.conversations:
            yield now.row()

    return ordered.mapInPandas(pack, PACKS)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        head, _, rest = part.partition("\n")
        turns.append((unescape_role(head), unescape(rest[: rest.rindex(END)])))
    return turns


def read_back(packs: DataFrame, ranks: bytes) -> DataFrame:
    """What each conversation of packed sequences says, as digests.

    Follows each conversation's nodes up to the root, decodes their tokens and parses the
    template. Returns conv_id, `n_turns`, `turns_sha256` (role, line break, text, line break
    of every turn), `loss_chars` and `loss_sha256` (all trained text, joined) and
    `formatted_chars`.
    """
    shared = packs.sparkSession.sparkContext.broadcast(ranks)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def digests(pack: dict) -> list[tuple]:
        tokens, ids = tokenizer(shared.value), pack["ids"]
        said: dict[int, tuple] = {}  # by leaf: copies of a conversation share it
        for leaf in {c["leaf"] for c in pack["conversations"]}:
            path, at = [], leaf
            while at >= 0:
                path.append(at)
                at = pack["parent"][at]
            path.reverse()
            formatted = tokens.decode([i for n in path for i in ids[pack["start"][n] : pack["end"][n]]])
            turns = parse(formatted)
            trained = "".join(unescape(tokens.decode(ids[pack["loss_start"][n] : pack["loss_end"][n]])) for n in path)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            said[leaf] = len(turns), sha(whole), len(trained), sha(trained), len(formatted)
        return [(c["conv_id"], *said[c["leaf"]]) for c in pack["conversations"]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):  # a batch holds thousands of sequences: only one is unpacked at a time
                columns = zip(*digests(batch.slice(at, 1).to_pylist()[0]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=DIGESTS)

    nodes = [F.col(f"nodes.{name}").alias(name) for name in ("start", "end", "parent", "loss_start", "loss_end")]
    return packs.select("ids", *nodes, "conversations").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
