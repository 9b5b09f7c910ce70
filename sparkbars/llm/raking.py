"""Mixing a corpus to target weights by iterative proportional fitting (raking).

Token counts are gathered per cell of source, language and topic. The cell weights are
scaled to each marginal's target shares in turn until all of them hold at once; the
calibrated weights then become the probabilities with which documents are sampled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table

DIMENSIONS = ("source", "lang", "topic")
MAX_CELLS_HERE = 100_000  # more cells than that are raked by the executors
OTHER = "(other)"  # in targets: the share of all categories that they do not name
RARE = 0.01  # cells that together hold no more than this share of the mix do not lower the rates of others

# Wanted shares of tokens in a training corpus of European languages: English leads but holds less than half,
# and license texts, which say the same over and over, are few. A share for others stays below RARE, so that
# a language with a handful of documents does not set the rates of all.
TARGETS = {
    "lang": {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.145, OTHER: 0.005},
    "topic": {"legal": 0.01, OTHER: 0.99},
}

# Topics by what stands in the text, tested in this order; anything else is "prose".
TOPIC_MARKS = {
    "legal": ("License", "Copyright", "Warranty"),
    "contact": ("@",),
    "table": (" | ",),
}


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, marks in reversed(TOPIC_MARKS.items()):
        topic = F.when(reduce(Column.__or__, [text.contains(m) for m in marks]), name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as one for every four bytes; at least 1, so that empty texts weigh too."""
    return (F.octet_length(text) / 4).cast("long") + 1


def rake(tokens: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Factors on `tokens` that make every marginal's shares equal its targets.

    `codes` gives each cell's category per dimension and `targets` the wanted share of
    each category. Where no factors meet all targets, the last round's are returned.
    """
    factors = np.ones(len(tokens))
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets, strict=True):
            held = np.bincount(code, tokens * factors, len(target))
            scale = np.divide(target * held.sum(), held, out=np.ones(len(target)), where=held > 0)
            factors *= scale[code]
            worst = max(worst, float(np.abs(scale[held > 0] - 1).max(initial=0)))
        if worst < tolerance:
            break
    return factors


@dataclass
class Mix:
    """The categories of each dimension, the sampling rate of each cell, and by how much shares miss their targets at most."""

    categories: dict[str, Column]
    rates: DataFrame
    deviation: float


def add_targets(cells: DataFrame, name: str, wanted: Mapping[str, float] | None) -> DataFrame:
    """Add the wanted share of each cell's category in dimension `name` as ``to_<name>``."""
    held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
    if wanted is None:
        held = held.withColumn("weight", F.col("held").cast("double"))
    else:
        shares = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in wanted.items()], f"{name} string, weight double")
        held = save(held.join(shares, name, "left"), "mix-named")
        unnamed = held.filter("weight IS NULL").agg(F.sum("held")).first()[0] or 1
        held = held.withColumn("weight", F.coalesce("weight", F.col("held") * float(wanted.get(OTHER, 0)) / unnamed))
    held = save(held, "mix-targets")
    total, count = held.agg(F.sum("weight"), F.count(F.lit(1))).first()
    share = F.col("weight") / total if total else F.lit(1 / max(count, 1))
    return cells.join(held.select(name, share.alias(f"to_{name}")), name)


def rake_here(cells: DataFrame) -> DataFrame:
    """Add each cell's `factor`, worked out in this process."""
    table = cells.toPandas()
    codes, shares = [], []
    for name in DIMENSIONS:
        code, names = table[name].factorize()
        share = np.zeros(len(names))
        share[code] = table[f"to_{name}"]
        codes.append(code)
        shares.append(share)
    table["factor"] = rake(table["tokens"].to_numpy(dtype=float), codes, shares)
    rows = list(table.itertuples(index=False, name=None))
    return cells.sparkSession.createDataFrame(rows, cells.withColumn("factor", F.lit(1.0)).schema)


def rake_spread(cells: DataFrame, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """As :func:`rake_here`, for more cells than one process should hold; the factors differ by a constant."""
    cells = cells.withColumn("factor", F.lit(1.0))
    columns = cells.columns
    for _ in range(rounds):
        moved = cells.withColumn("moved", F.lit(0.0))
        for name in DIMENSIONS:
            held = moved.groupBy(name).agg(F.sum(F.col("tokens") * F.col("factor")).alias("held"), F.max(f"to_{name}").alias("to"))
            scale = held.select(name, F.when(F.col("held") > 0, F.col("to") / F.col("held")).alias("scale"))
            moved = moved.join(scale, name).select(
                *(c for c in columns if c != "factor"),
                (F.col("factor") * F.coalesce("scale", F.lit(1.0))).alias("factor"),
                F.greatest("moved", F.abs(F.coalesce("scale", F.lit(1.0)) - 1)).alias("moved"),
            )
        cells = save(moved, "mix-factors")
        if (cells.agg(F.max("moved")).first()[0] or 0) < tolerance:
            break
    return cells.select(columns)


def common_scale(cells: DataFrame) -> float:
    """The factor that becomes a rate of 1: the largest one, leaving out cells that are too rare to matter."""
    mixed = F.col("tokens") * F.col("factor")
    steps = cells.filter("factor > 0").groupBy(F.floor(64 * F.log2("factor")).alias("step"))
    steps = steps.agg(F.max("factor").alias("top"), F.sum(mixed).alias("held")).orderBy(F.desc("step")).collect()
    left = RARE * sum(s["held"] for s in steps)
    for s in steps:
        left -= s["held"]
        if left < 0:
            return s["top"]
    return 1.0


def largest_deviation(cells: DataFrame) -> float:
    """The largest difference between a category's expected share of the sampled tokens and its target."""
    kept = F.sum(F.col("tokens") * F.col("rate"))
    total = cells.agg(kept).first()[0] or 1.0
    misses = [cells.groupBy(d).agg(F.abs(kept / total - F.max(f"to_{d}")).alias("miss")).select("miss") for d in DIMENSIONS]
    return reduce(DataFrame.unionAll, misses).agg(F.max("miss")).first()[0] or 0.0


def plan_mix(documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None) -> Mix:
    """Sampling rates that bring the corpus to the target shares.

    `targets` maps a dimension to the wanted shares of tokens by category; categories that
    it leaves out are dropped from the mix, unless it has a share for ``OTHER``. A dimension
    without targets keeps its shares. The largest rate is 1, so no document is repeated;
    categories too rare to matter may fall short of their targets for that.
    """
    missing = F.lit("(none)")
    values = {
        "source": F.coalesce(F.col("source").cast("string"), missing),
        "lang": F.coalesce(F.col("lang").cast("string"), missing),
        "topic": topic_of(whole_text()) if topic is None else F.coalesce(topic, missing),
    }
    cells = documents.groupBy(*(v.alias(d) for d, v in values.items())).agg(F.sum(token_count(whole_text())).alias("tokens"))
    cells = save(cells, "mix-tokens")
    few = cells.count() <= MAX_CELLS_HERE
    for name in DIMENSIONS:
        cells = add_targets(cells, name, (targets or {}).get(name))
    cells = save((rake_here if few else rake_spread)(cells), "mix-cells")
    cells = cells.withColumn("rate", F.least(F.lit(1.0), F.col("factor") / common_scale(cells)))
    rates = cells.select(*DIMENSIONS, "rate")
    return Mix(values, F.broadcast(rates) if few else rates, largest_deviation(cells))


def draw(documents: DataFrame, mix: Mix, seed: int = 17) -> DataFrame:
    """Each row with a struct `mix`: its source, language and topic category, its rate, and whether it is drawn.

    The draw depends on doc_id and `seed` alone, so reruns and repeated rows agree.
    """
    rates = mix.rates.select(F.struct(*DIMENSIONS).alias("_cell"), F.col("rate").alias("_rate"))
    cell = F.struct(*(c.alias(d) for d, c in mix.categories.items()))
    chance = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    drawn = documents.withColumn("_at", cell).join(rates, F.col("_at") == F.col("_cell"))
    mixed = F.struct("_at.*", F.col("_rate").alias("rate"), (chance < F.col("_rate")).alias("sampled"))
    return drawn.withColumn("mix", mixed).drop("_at", "_cell", "_rate")


def sample_mix(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None, seed: int = 17
) -> DataFrame:
    """Draw documents so that the expected tokens meet the targets.

    `documents` has doc_id, text, source and lang; other columns are ignored. Returns one
    row per document: doc_id, the three categories, `tokens`, `rate`, `sampled`, and the
    `deviation` of the whole mix: by how much an expected share misses its target at most.
    NULL text counts as empty, NULL source or language is a category of its own.
    """
    used = documents.select("doc_id", "text", "source", "lang")
    mix = plan_mix(documents, targets, topic)
    drawn = draw(used, mix, seed)
    return drawn.select("doc_id", *(f"mix.{d}" for d in DIMENSIONS), token_count(whole_text()).alias("tokens"), "mix.rate", "mix.sampled", F.lit(mix.deviation).alias("deviation"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rate and draw of every document under the wanted shares of languages and topics, with sources as they are."""
    return sample_mix(read_table(spark, sf_dir, "documents"), TARGETS)
