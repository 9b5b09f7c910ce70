"""Near-copies by pairs of words: sketches propose links, full sets decide them.

A sketch has one small number per register: how small the least of many exponentially
distributed hashes is, on an exponential scale. Sketches of parts merge to that of the whole by
the greater number, and similar sets agree in most registers. Sets that agree in a whole band of
registers are compared: first by the similarity that makes their two sketches likeliest, then
shingle by shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.components import components
from sparkbars.llm.hashed_text import WordValues
from sparkbars.llm.near_copies import mixed
from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table

SIMILAR_PERCENT = 80
ROWS, BANDS = 8, 64  # a pair at 80 % agrees in no band three times in a million
REGISTERS = ROWS * BANDS
BASE, RATE, LARGEST = 1.1, 20.0, 255  # registers fit one byte for sets of up to a million shingles
UNLIKELY = 16.0  # by so much the log-likelihood of 80 % may fall short of the best estimate's
FEWEST = 4  # smaller sets are 80 % alike only if they are the same
LEADER_MEMBERS = 256
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 2_000_000
STEP_VALUES = 200_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str) -> set[bytes]:
    """Distinct pairs of words between ASCII blanks; a single word is a shingle of its own."""
    words = text.encode().translate(_LOWER).split()
    return {b" ".join(p) for p in zip(words, words[1:], strict=False)} if len(words) > 1 else set(words)


def shingle_codes(text: str, codes: WordValues) -> np.ndarray:
    """:func:`shingles` as sorted 64-bit codes."""
    words = np.array([codes[w] for w in text.encode().translate(_LOWER).split()], dtype=np.uint64)
    return np.unique(mixed(mixed(words[:-1]) + words[1:]) if len(words) > 1 else words)


def _word_code(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set, none of them empty.

    Every shingle sends marks to random registers at random moments, at a constant rate. Each
    register keeps its first mark. Later marks of a shingle are drawn only for as long as they
    could come first anywhere in their set, so a large set costs few marks a shingle.
    """
    code = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    time = np.zeros(len(code))
    first = np.full(len(sets) * REGISTERS, np.inf)
    drawn = 0
    while len(code):
        steps = max(1, min(REGISTERS, STEP_VALUES // len(code)))
        draws = mixed(mixed(code[:, None] + np.arange(drawn + 1, drawn + steps + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)))
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / 2**53) / (REGISTERS * RATE)
        times = time[:, None] + np.cumsum(waits, axis=1)
        np.minimum.at(first, (owner[:, None] * REGISTERS + (mixed(draws) % np.uint64(REGISTERS)).astype(np.int64)).ravel(), times.ravel())
        time, drawn = times[:, -1], drawn + steps
        going = time < first.reshape(-1, REGISTERS).max(axis=1)[owner]
        code, owner, time = code[going], owner[going], time[going]
    scale = np.floor(1 - np.log(first) / math.log(BASE))
    return np.clip(scale, 0, LARGEST).astype(np.uint8).reshape(-1, REGISTERS)


def likely_similar(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int, percent: int = SIMILAR_PERCENT) -> bool:
    """Whether two sketches of sets of known sizes may belong to sets that are `percent` alike.

    The likelihood of a similarity follows from how many registers are greater, smaller and
    equal. The best similarity is compared with the best one from `percent` on.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = min(u / v, v / u)
    if most * 100 < percent - 1e-6:
        return False
    greater, smaller = int((a > b).sum()), int((a < b).sum())

    def likelihood(alike: np.ndarray) -> np.ndarray:
        up, down = (-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE) for x in (u - v * alike, v - u * alike))
        shares = np.maximum([up, down, 1 - up - down], 1e-12)
        return greater * np.log(shares[0]) + smaller * np.log(shares[1]) + (len(a) - greater - smaller) * np.log(shares[2])

    enough = likelihood(np.linspace(min(percent / 100, most), most, 30)).max()
    return bool(enough >= likelihood(np.linspace(0, most, 200)).max() - UNLIKELY)


def sign(documents: DataFrame) -> DataFrame:
    """Each row with the size and a digest of its shingle set, and the sketch of sets large enough to have near-copies."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordValues(_word_code)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                sets = [shingle_codes(t, codes) for t in part["text"]]
                large = [s for s in sets if len(s) >= FEWEST]
                found = iter(sketches(large) if large else ())
                yield part.assign(
                    size=[len(s) for s in sets],
                    same=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    sketch=[next(found).tobytes() if len(s) >= FEWEST else None for s in sets],
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(signed, f"row long, doc_id {doc_id}, text string, size long, same binary, sketch binary")


def band_keys(sets: DataFrame) -> DataFrame:
    """One key per set and band of its sketch."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * ROWS + 1, F.lit(ROWS))))
    return sets.filter(F.col("sketch").isNotNull()).select("row", F.explode(band).alias("key"))


def beside_leader(pairs: DataFrame, values: DataFrame, read: Callable[[Any], Any], alike: Callable[[Any, Any], bool]) -> DataFrame:
    """The pairs of `row` and `leader` whose values are alike.

    `values` has row and value. Rows stream past their leader's value, so a leader may have
    any number of them; many are dealt to several tasks.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / LEADER_MEMBERS).alias("parts"))
    placed = pairs.join(parts, "leader").select("row", "leader", F.pmod(F.xxhash64("row"), F.col("parts")).alias("part"))
    leaders = placed.select(F.col("leader").alias("row"), "leader", "part").distinct()
    rows = placed.unionAll(leaders).join(values, "row").repartition("leader", "part")
    rows = rows.sortWithinPartitions("leader", "part", F.col("row") != F.col("leader")).select("row", "leader", "value")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = None
        for batch in batches:
            good = []
            for row, leader, value in zip(batch["row"], batch["leader"], batch["value"], strict=True):
                if row == leader:
                    own = read(value)
                good.append(row != leader and alike(own, read(value)))
            yield batch.loc[good, ["row", "leader"]]

    return rows.mapInPandas(compared, "row long, leader long")


def tie_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare all rows of one block, or of two blocks across; ties each linked row to one it is connected with."""
    codes = WordValues(_word_code)
    sets = [shingle_codes(t, codes) for t in block["value"]]
    n, size = len(sets), np.array([len(s) for s in sets], dtype=float)
    owner = np.repeat(np.arange(n), size.astype(int))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[held[column[order]] > 1]  # shingles of one text alone are in no overlap
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((n, n))
    width = max(1, 8_000_000 // n)
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        grid = np.zeros((n, width), dtype=np.float32)
        grid[owner[some], column[some] - start] = 1
        common += grid @ grid.T
    label = block["label"].to_numpy()
    joined = (common * (100 + percent) >= percent * (size[:, None] + size) - 1e-3) | (label[:, None] == label)
    row, tie = block["row"].to_numpy(), np.full(n, -1)
    for i in range(n):
        if tie[i] < 0:
            reached, edge = np.zeros(n, dtype=bool), np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(joined[edge].any(axis=0) & ~reached)
            tie[reached] = i
    some = label[tie] != label
    return pd.DataFrame({"a": row[some], "b": row[tie[some]]})


def compare_families(open_buckets: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Ties between all linked rows of buckets whose members are not yet all in one component.

    `open_buckets` has key, row and label (the row's component so far). Buckets with common
    rows form a family. It is cut into blocks, and each pair of blocks is one piece of work.
    """
    first = open_buckets.groupBy("key").agg(F.min("row").alias("b"))
    families = components(open_buckets.join(first, "key").select(F.col("row").alias("a"), "b")).withColumnRenamed("root", "family")
    rows = open_buckets.select("row", "label").distinct().join(families, F.col("row") == F.col("node")).drop("node")
    rows = save(rows.join(sets.select("row", "size"), "row"), "sketch-families")
    blocks = rows.groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = rows.join(blocks, "family").withColumn("side", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("row", "label", "family", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))
    work = placed.join(texts, "row").groupBy("family", "first", "second")
    return work.applyInPandas(lambda block: tie_block(block, percent), "a long, b long")


def link_sets(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Components (`node`, `root`) of sets that are `percent` alike; sets without a link have no row.

    Sets with a common band key form a bucket. First, each member is compared with the
    bucket's first one only, so a group of near-copies of any size costs few comparisons each.
    Buckets that this does not join in one component are compared in full.
    """
    keys = save(band_keys(sets), "sketch-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("held"), F.min("row").alias("leader")).filter("held > 1")
    members = save(keys.join(shared, "key"), "sketch-buckets")
    sketch = sets.select("row", F.struct("sketch", "size").alias("value"))

    def read_sketch(value: dict) -> tuple[np.ndarray, int]:
        return np.frombuffer(value["sketch"], dtype=np.uint8), value["size"]

    def alike(a: set[bytes], b: set[bytes]) -> bool:
        common = len(a & b)
        return 100 * common >= percent * (len(a) + len(b) - common)

    pairs = save(members.filter("row <> leader").select("row", "leader").distinct(), "sketch-pairs")
    likely = save(beside_leader(pairs, sketch, read_sketch, lambda a, b: likely_similar(*a, *b, percent)), "sketch-likely")
    links = save(beside_leader(likely, texts, shingles, alike).select(F.col("row").alias("a"), F.col("leader").alias("b")), "sketch-links")
    roots = save(components(links), "sketch-components")
    # A bucket of two has been compared in full.
    rest = members.filter("held > 2").join(roots.withColumnRenamed("node", "row"), "row", "left")
    rest = rest.select("key", "row", F.coalesce("root", "row").alias("label"))
    mixed_keys = rest.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high").select("key")
    rest = save(rest.join(mixed_keys, "key"), "sketch-open")
    if rest.isEmpty():
        return roots
    return components(links.unionAll(save(compare_families(rest, sets, texts, percent), "sketch-ties")))


def group_near_copies(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of word pairs are `percent` alike (Jaccard), directly or through others.

    `documents` has doc_id and text; other columns are ignored. Capital letters A-Z count as
    small ones, punctuation counts. Returns one row per input row: doc_id, `n_shingles` (the
    size of its set), `component_id` (the smallest doc_id of its group) and `kept`, whether
    that is its own. Texts without words, NULL included, have no shingles and stay alone. Rows
    without a doc_id take part; alone, they have a NULL component_id and are kept.
    """
    signed = save(sign(documents), "sketch-signed")
    # Equal sets go on as one, so a group of copies of any size costs one row.
    sets = signed.filter("size > 0").groupBy("same").agg(F.min("row").alias("row"), F.max("size").alias("size"), F.min("sketch").alias("sketch"))
    sets = save(sets, "sketch-sets")
    roots = link_sets(sets, signed.select("row", F.col("text").alias("value")), percent)
    known = sets.select("same", "row").join(roots, F.col("row") == F.col("node"), "left").select("same", F.coalesce("root", "row").alias("root"))
    placed = signed.select("doc_id", "size", "same", "row").join(known, "same", "left")
    placed = placed.select("doc_id", "size", F.when(F.col("size") > 0, F.col("root")).otherwise(F.col("row")).alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root").select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all documents, at two words and 80 %."""
    return group_near_copies(read_table(spark, sf_dir, "documents"))
