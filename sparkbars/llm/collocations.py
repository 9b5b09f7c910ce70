"""Word pairs, triples and quadruples that stand together more often than their parts suggest.

Phrases are counted as nodes of a suffix tree of all texts, cut off at four words. The tree is
partitioned by prefixes of words before it is built: prefixes are counted, those too rare to
matter are dropped, and the rest go to as many groups as a memory budget asks for. Each group
builds its subtrees alone, from its suffixes in sorted order, and reads the counts of all inner
nodes from the totals of their leaves. A prefix that exceeds the budget is split further, by
whole suffixes.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.near_copies import mixed
from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table

LONGEST = 4
MIN_COUNT = 30
CONTAINED_PERCENT = 80  # a phrase this often part of a longer one is dropped
SCORE_SCALE = 2_000_000
TOP = 2_000
NO_LANGUAGE = "und"

CHUNK_BYTES = 3_000_000
GROUP_SUFFIXES = 1_000_000  # memory budget of a group of subtrees, in suffixes
SKETCH_BITS = 1 << 27  # 16 MB, whatever the size of the corpus
SALTS = 64

BREAK, NOTHING = b"\n", b""
_TO = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")


def word_codes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little") for w in words], dtype=np.uint64)


class Chunk:
    """The words of some texts of one language as numbers; 0 stands between pieces and texts."""

    def __init__(self, lang: str, texts: Iterable[str]) -> None:
        self.lang = lang
        number: defaultdict[bytes, int] = defaultdict(count(2).__next__, {BREAK: 0, NOTHING: 1})
        words = (BREAK.join(t.encode() for t in texts) + BREAK).translate(_TO).replace(BREAK, b" \n ").split(b" ")
        numbers = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
        self.numbers = numbers[numbers != 1]
        self.words = list(number)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A code for each position's word and the next, and whether both are words of one piece."""
        self.codes = word_codes(self.words)[self.numbers]
        inside = self.numbers > 0
        return mixed(mixed(self.codes[:-1]) + self.codes[1:]), inside[:-1] & inside[1:]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
    """Texts by language, some megabytes at a time; a text is never cut."""
    for batch in batches:
        for lang, rows in batch.groupby("lang")["text"]:
            part, size = [], 0
            for text in rows:
                part.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield Chunk(lang, part)
                    part, size = [], 0
            if part:
                yield Chunk(lang, part)


class Sketch:
    """A set of codes as a bitmap of fixed size: members are always found, others rarely."""

    def __init__(self, codes: DataFrame) -> None:
        place = F.pmod("code", F.lit(SKETCH_BITS))
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")))
        rows = codes.groupBy((place / 64).cast("int").alias("at")).agg(bits.alias("bits")).toPandas()  # at most SKETCH_BITS / 64 rows
        bitmap = np.zeros(SKETCH_BITS // 64, dtype=np.int64)
        bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        self.shared: Broadcast = codes.sparkSession.sparkContext.broadcast(bitmap)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = (codes % np.uint64(SKETCH_BITS)).astype(np.int64)
        return (self.shared.value[place >> 6] >> (place & 63)) & 1 > 0


def count_words(texts: DataFrame) -> DataFrame:
    """How often each frequent word occurs per language; the word '' counts all words."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            counts = np.bincount(chunk.numbers, minlength=len(chunk.words))
            counts[1] = counts[2:].sum()  # the number of the empty word
            rows = np.flatnonzero(counts[1:]) + 1
            if len(rows):
                yield pd.DataFrame({"lang": chunk.lang, "phrase": [chunk.words[i].decode() for i in rows], "n": counts[rows]})

    rows = texts.mapInPandas(counted, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= MIN_COUNT) | (F.col("phrase") == ""))


def count_prefixes(texts: DataFrame, words: Sketch) -> DataFrame:
    """Codes of frequent two-word prefixes, over all languages; rare words are left out before anything moves."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            codes, inside = chunk.pairs()
            frequent = words.holds(chunk.codes)
            found, n = np.unique(codes[inside & frequent[:-1] & frequent[1:]], return_counts=True)
            yield pd.DataFrame({"code": found.view(np.int64), "n": n})

    return texts.mapInPandas(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def suffixes(texts: DataFrame, prefixes: Sketch, heavy: Sketch, groups: int) -> DataFrame:
    """The suffixes behind frequent prefixes, up to four words, with their number and group.

    A suffix ends before the first pair of words that is too rare. `whole` tells whether all
    suffixes with its prefix are in the same group.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            codes, inside = chunk.pairs()
            two = np.append(inside & prefixes.holds(codes), [False] * LONGEST)
            three = two[:-1] & two[1:]
            at = np.flatnonzero(two)
            if not len(at):
                continue
            words = np.append(chunk.numbers, [0] * LONGEST)
            third = np.where(three[at], words[at + 2], 0)
            fourth = np.where(three[at] & three[at + 1], words[at + 3], 0)
            first, last = (words[at] << 32) | words[at + 1], (third << 32) | fourth
            order = np.lexsort((last, first))
            first, last = first[order], last[order]
            new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (last[1:] != last[:-1])]))
            code, first, last = codes[at[order[new]]], first[new], last[new]
            split = heavy.holds(code)
            group = mixed(code + np.where(split, mixed(last.view(np.uint64)), np.uint64(0))) % np.uint64(groups)
            parts = zip(*(((x >> s) & 0xFFFFFFFF).tolist() for x in (first, last) for s in (32, 0)), strict=True)
            text = [b" ".join([chunk.words[i] for i in p if i]).decode() for p in parts]
            yield pd.DataFrame(
                {"lang": chunk.lang, "phrase": text, "n": np.diff(np.append(new, len(order))), "group": group.astype(np.int32), "whole": ~split}
            )

    return texts.mapInPandas(cut, "lang string, phrase string, n long, group int, whole boolean")


def leaf_totals(leaves: Iterable[tuple[str, str, int, bool]]) -> Iterator[tuple[str, str, int]]:
    """Counts of all phrases in subtrees whose leaves come in sorted order.

    Only the path to the current leaf is held. Counts below MIN_COUNT are left out where
    they are final; those of a prefix split over groups are parts of a sum.
    """
    path: list[str] = []
    totals: list[int] = []
    complete = True

    def close(depth: int) -> Iterator[tuple[str, str, int]]:
        while len(path) > depth:
            total = totals.pop()
            if len(path) > 2 and (total >= MIN_COUNT or not (complete or len(path) > LONGEST)):
                yield path[0], " ".join(path[1:]), total
            path.pop()
            if totals:
                totals[-1] += total

    for lang, phrase, n, whole in leaves:
        words = [lang, *phrase.split(" ")]
        shared = 0
        for a, b in zip(path, words, strict=False):
            if a != b:
                break
            shared += 1
        yield from close(shared)
        complete = whole
        path += words[shared:]
        totals += [0] * (len(path) - len(totals))
        totals[-1] += n
    yield from close(0)


def count_phrases(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent words (with the count of all words as '') and frequent phrases, per language."""
    words = save(count_words(texts), "collocation-words")

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"code": word_codes(map(str.encode, batch["phrase"])).view(np.int64)})

    frequent = Sketch(words.filter("phrase <> ''").select("phrase").mapInPandas(coded, "code long"))
    prefixes = save(count_prefixes(texts, frequent), "collocation-prefixes")
    total = prefixes.agg(F.sum("n")).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_SUFFIXES))
    leaves = suffixes(texts, Sketch(prefixes), Sketch(prefixes.filter(F.col("n") > GROUP_SUFFIXES // 4)), groups)

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves = (row for batch in batches for row in zip(*(batch[c].tolist() for c in ("lang", "phrase", "n", "whole")), strict=True))
        found = leaf_totals(leaves)
        while part := [node for _, node in zip(range(50_000), found)]:
            yield pd.DataFrame(part, columns=["lang", "phrase", "n"])

    ordered = leaves.repartition(groups, "group").withColumn("words", F.split("phrase", " ")).sortWithinPartitions("lang", "words")
    nodes = ordered.select("lang", "phrase", "n", "whole").mapInPandas(built, "lang string, phrase string, n long")
    phrases = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)
    return words, save(phrases, "collocation-phrases")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score frequent phrases by their weakest cut in two; leave out parts of longer phrases.

    A cut into parts that occur l and r times scores floor(2000000 * a / (l + r)) for a
    phrase that occurs a times: 1000000 if neither part ever stands alone.
    """
    split = phrases.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda at: _part(F.col("words"), at, length)),
        )
    )
    longer = split.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "decimal(20,0)"
    held = F.coalesce(F.col("longer"), F.lit(0)).cast(exact) * 100 >= F.col("a").cast(exact) * CONTAINED_PERCENT
    free = split.join(longer, ["lang", "phrase"], "left").filter(~held)
    counts = words.filter("phrase <> ''").unionByName(phrases)
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": _part(F.col("words"), F.lit(1), F.col("k")), "right": _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr(f"({SCORE_SCALE} * cast(a as {exact})) div (cast(l as {exact}) + cast(r as {exact}))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def find_collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best phrases of two to four words in each language.

    `documents` has text and lang; other columns are ignored. Capital letters A-Z count as
    small ones, and phrases end at punctuation and line ends. A NULL text counts as empty, a
    NULL language as 'und'. Phrases occur 30 times or more. Returns lang, `rank` from 1 (by
    score, then a, then phrase), phrase, `a` (its count), `l` and `r` (counts of the parts at
    its weakest cut), `n` (all words of the language) and `score`. A language without such a
    phrase has no row.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), whole_text().alias("text"))
    words, phrases = count_phrases(texts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language gives its own best first, so no task sees all phrases of one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = score_phrases(words, phrases).withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    total = words.filter("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases per language of all documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
