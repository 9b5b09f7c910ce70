"""Near-copies by word n-grams: MinHash bands find candidates, exact overlaps decide.

Every document's set of five-word shingles gets several MinHash signatures. Documents that
agree in one whole signature are candidates. All signatures have the same length, the longest
with which pairs at the threshold are found with the target probability. Candidates are then
compared shingle by shingle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.components import components
from sparkbars.llm.hashed_text import WordValues
from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table

WORDS = 5
SIMILARITY = 0.8
TREES = 20
LONGEST_PREFIX = 12
TARGET_RECALL = 0.995
BLOCK_DOCUMENTS = 512  # candidates that are compared with as many others in one go
BLOCK_SHINGLES = 2_000_000

WORD = re.compile(r"\w+")
ODD = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(trees: int, similarity: float, recall: float, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix with which some tree brings a pair at the threshold together, at the target rate."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def word_code(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that their order says nothing about the words."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def shingles(text: str, codes: WordValues) -> np.ndarray:
    """The set of a text's word n-grams as sorted 64-bit codes; a shorter text is one n-gram, a text without words none."""
    words = np.array([codes[w] for w in WORD.findall(text.lower())], dtype=np.uint64)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + words[i : i + len(total)])
    return np.unique(total)


def prefixes(sets: list[np.ndarray], trees: int, length: int) -> np.ndarray:
    """One code per set and tree: the tree's number and the first `length` MinHashes of the set there."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.random.default_rng(11).integers(1, 1 << 63, size=(trees, length), dtype=np.uint64) | np.uint64(1)
    out = np.empty((len(sets), trees), dtype=np.uint64)
    for tree in range(trees):
        code = np.full(len(sets), tree + 1, dtype=np.uint64)
        for key in keys[tree]:
            code = mixed(code + np.minimum.reduceat((flat ^ (flat >> np.uint64(32))) * key, starts))
        out[:, tree] = code
    return out.view(np.int64)


def sign(documents: DataFrame, length: int) -> DataFrame:
    """Each document's shingle set as a code, its size and its prefix per tree."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordValues(word_code)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingles(t, codes) for t in part["text"]]
                full = [s for s in sets if len(s)]
                found = iter(prefixes(full, TREES, length) if full else ())
                same = [hashlib.blake2b(s.tobytes() or b"text " + t.encode(), digest_size=16).digest() for s, t in zip(sets, part["text"], strict=True)]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "same": same, "size": [len(s) for s in sets], "prefixes": [next(found) if len(s) else [] for s in sets]}
                )

    return documents.mapInPandas(signed, "doc_id long, same binary, size long, prefixes array<long>")


def compare_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the documents of one block with each other, or of two blocks across.

    Returns each document's number of links (weighted by copies), and a tie from each
    linked document to one representative of those it is linked with, directly or not.
    """
    block = block.drop_duplicates("rep")  # a row may be repeated in the input
    codes = WordValues(word_code)
    sets = [shingles(t, codes) for t in block["text"]]
    n, size = len(sets), np.array([len(s) for s in sets], dtype=float)
    owner = np.repeat(np.arange(n), size.astype(int))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n))  # doubles, or pairs at exactly the threshold are lost to rounding
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, 8_000_000 // n)
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        grid = np.zeros((n, int(column[some].max()) - start + 1), dtype=np.float32)
        grid[owner[some], column[some] - start] = 1
        common += grid @ grid.T
    linked = common * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-6
    np.fill_diagonal(linked, False)
    side = block["side"].to_numpy()
    if block["first"].iat[0] != block["second"].iat[0]:
        linked &= side[:, None] != side[None, :]
    ids = block["rep"].to_numpy()
    links = linked @ block["copies"].to_numpy(dtype=float)
    tie = np.full(n, -1)
    for i in range(n):
        if tie[i] < 0 and links[i]:
            reached, edge = np.zeros(n, dtype=bool), np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            tie[reached] = i
    some = tie >= 0
    return pd.DataFrame({"a": ids[some], "b": ids[tie[some]], "links": links[some].astype(int)})


def find_near_copies(documents: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `similarity` (Jaccard), directly or through others.

    `documents` has doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, `class_id` (the smallest doc_id of its group) and `n_links`, how many other
    documents it is itself that similar to. Case and punctuation do not count. Texts without
    any word, NULL and empty ones included, are linked to identical texts only. Rows that
    repeat a document count as copies of it.
    """
    texts = documents.select("doc_id", whole_text().alias("text"))
    signed = save(sign(texts, prefix_length(TREES, similarity, recall)), "near-signed")
    # Documents with the same shingles go on as one, so a group of copies of any size costs one row.
    sets = signed.groupBy("same").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"), F.min("prefixes").alias("prefixes")
    )
    sets = save(sets, "near-sets")
    keys = sets.select("rep", F.explode("prefixes").alias("prefix"))
    runs = keys.groupBy("prefix").agg(F.min("rep").alias("leader"), F.count(F.lit(1)).alias("held")).filter("held > 1")
    candidates = components(keys.join(runs, "prefix").select(F.col("rep").alias("a"), F.col("leader").alias("b")))

    members = save(candidates.join(sets.select("rep", "copies", "size"), F.col("node") == F.col("rep")).drop("node"), "near-members")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    # A large group is cut into blocks, and each pair of blocks is one piece of work.
    placed = members.join(blocks, "root").withColumn("side", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("root", "rep", "copies", "side", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))
    compared = save(
        texts.withColumnRenamed("doc_id", "rep").join(placed.hint("merge"), "rep")  # candidates grow with the corpus
        .groupBy("root", "first", "second")
        .applyInPandas(lambda block: compare_block(block, similarity), "a long, b long, links long"),
        "near-links",
    )
    links = compared.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = components(compared.select("a", "b")).withColumnRenamed("node", "rep")
    known = sets.select("same", "rep", "copies").join(links, "rep", "left").join(classes, "rep", "left")
    return signed.select("doc_id", "same").join(known, "same").select(
        "doc_id",
        F.coalesce("root", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and number of links of every document, at five words and a similarity of 0.8."""
    return find_near_copies(read_table(spark, sf_dir, "documents"))
