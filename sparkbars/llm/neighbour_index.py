"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample of vectors is cut into balanced parts, so that
neighbours share a part. A small network learns which part a vector belongs to. It then
places every vector, and sends each query to its most probable parts, where candidates
are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.hashed_text import Adam
from sparkbars.llm.tables import save
from sparkbars.sources.klines import read_table

SAMPLE_VECTORS = 8000  # vectors that the partitions are learned from, or more if there are many partitions
SAMPLE_PER_PARTITION = 30
PARTITIONS = 32  # at least; their number grows with the table
MOST_PARTITIONS = 1024
PARTITION_ROWS = 20_000
NEIGHBOURS = 10  # edges per vector of the graph
HIDDEN = 64
TRIAL_VECTORS = 1000  # more vectors, on which the number of partitions to visit is found
TARGET_RECALL = 0.95
BLOCK_ROWS = 4000  # vectors of a partition that are compared with as many of its queries in one go


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Indices of each vector's nearest others, a block of rows at a time."""
    found = []
    for at in range(0, len(vectors), 1000):
        near = vectors[at : at + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, min(neighbours, len(vectors) - 1) - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few edges between them.

    Starts from slabs found by halving along the widest direction, then lets vectors move
    to the part that holds most of their neighbours while there is room in it.
    """
    part = np.zeros(len(vectors), dtype=int)
    blocks = [np.arange(len(vectors))]
    while len(blocks) < parts:
        blocks.sort(key=len)
        block = blocks.pop()
        centred = vectors[block] - vectors[block].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = block[np.argsort(centred @ direction, kind="stable")]
        blocks += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, block in enumerate(blocks):
        part[block] = number
    room = int(1.1 * len(vectors) / parts) + 1
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (source, part[target]), 1)
        np.add.at(votes, (target, part[source]), 1)
        size = np.bincount(part, minlength=parts)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            to = int(votes[i].argmax())
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each vector's log-probability per partition."""

    layers: dict[str, np.ndarray]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(vectors @ self.layers["into"] + self.layers["shift"], 0)
        return hidden @ self.layers["out"] + self.layers["lean"]

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The `count` most probable partitions of each vector, best first."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")[:, :count]


def fit_router(vectors: np.ndarray, parts: int = PARTITIONS, passes: int = 30, seed: int = 5) -> Router:
    """Learn the partitions from unit vectors. A handful of vectors gets fewer partitions."""
    parts = max(1, min(parts, len(vectors) // (2 * NEIGHBOURS)))
    dims, rng = (vectors.shape[1] if len(vectors) else 1), np.random.default_rng(seed)
    layers = {
        "into": rng.normal(0, (2 / dims) ** 0.5, (dims, HIDDEN)), "shift": np.zeros(HIDDEN),
        "out": rng.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, parts)), "lean": np.zeros(parts),
    }
    router = Router(layers)
    if parts == 1:
        return router
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, vectors, parts)
    # A vector counts towards the parts of its neighbours too: that is where a search for it must look.
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 0.5 / graph.shape[1])
    wanted[np.arange(len(part)), part] += 0.5
    optimiser = Adam(0.003)
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            x = vectors[rows]
            hidden = np.maximum(x @ layers["into"] + layers["shift"], 0)
            scores = hidden @ layers["out"] + layers["lean"]
            likely = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = (likely / likely.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (slope @ layers["out"].T) * (hidden > 0)
            optimiser.step(layers, {"into": x.T @ back, "shift": back.sum(axis=0), "out": hidden.T @ slope, "lean": slope.sum(axis=0)})
    return router


def probes_needed(router: Router, vectors: np.ndarray, trial: np.ndarray, count: int, target: float = TARGET_RECALL) -> int:
    """How many partitions a query must visit to find `target` of its `count` nearest vectors.

    Measured on `trial` vectors that the router has not seen.
    """
    parts = len(router.layers["lean"])
    if parts == 1 or not len(trial):
        return parts
    homes = router.ranked(vectors, 1)[:, 0]
    near = np.argpartition(-(trial @ vectors.T), count - 1, axis=1)[:, :count]
    turn = np.argsort(router.ranked(trial, parts), axis=1)  # when each partition is visited
    visited = np.take_along_axis(turn, homes[near], axis=1)
    return int(np.quantile(visited, target, method="higher")) + 1


def usable(vector: Column) -> Column:
    """Whether a cosine can be taken: not NULL or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, in double precision; equal rows get equal values."""
    dot = (vectors * query).sum(axis=1)
    return dot / np.sqrt((vectors * vectors).sum(axis=1)) / np.sqrt((query * query).sum())


def nearest_in_block(block: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's nearest candidates among the rows of one block."""
    vectors = np.array(block["vector"].tolist(), dtype=np.float64)
    ids, asks = block["vec_id"].to_numpy(), block["asks"].to_numpy(dtype=bool)
    order = np.argsort(ids[~asks], kind="stable")
    pool, pool_ids = vectors[~asks][order], ids[~asks][order]
    out: list[pd.DataFrame] = []
    if len(pool):
        # Of equal vectors only the smallest ids can win, so the others need no comparison.
        _, same = np.unique(pool, axis=0, return_inverse=True)
        kept = pd.DataFrame({"same": same.ravel(), "id": pool_ids}).drop_duplicates()
        kept = kept.index[kept.groupby("same").cumcount() <= count]
        pool, pool_ids = pool[kept], pool_ids[kept]
        rough = unit(vectors[asks]) @ unit(pool).T
        for query_id, query, near in zip(ids[asks], vectors[asks], rough, strict=True):
            near = np.where(pool_ids == query_id, -np.inf, near)
            few = min(count, len(near))
            bar = np.partition(near, -few)[-few]
            close = np.flatnonzero((near >= bar - 1e-9) & (near > -np.inf))
            exact = cosines(query, pool[close])
            best = np.lexsort((pool_ids[close], -exact))[:count]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": pool_ids[close][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best_of_visits(placed: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The `count` nearest vectors of each query in the partitions that it visits, as the array ``best``.

    Vectors and queries of a partition are both cut into blocks, and each pair of blocks is
    one piece of work, so a crowded partition or a popular one needs no more memory.
    """
    asked = queries.select("vec_id", "vector", F.explode("visits").alias("home"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # One row per partition that has vectors and queries.
    sizes = F.broadcast(save(blocks(placed, "blocks").join(blocks(asked, "turns"), "home"), "vector-blocks"))

    def own(number: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(number)).cast("int")

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    pool = placed.join(sizes, "home").select("home", own("blocks").alias("block"), every("turns").alias("turn"), "vec_id", "vector", F.lit(False).alias("asks"))
    visitors = asked.join(sizes, "home").select("home", every("blocks").alias("block"), own("turns").alias("turn"), "vec_id", "vector", F.lit(True).alias("asks"))
    found = pool.unionByName(visitors).groupBy("home", "block", "turn").applyInPandas(
        lambda block: nearest_in_block(block, count), "query_id long, vec_id long, score double"
    )
    best = F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    return found.groupBy("query_id").agg(F.slice(best, 1, count).alias("best"))  # at most `count` rows per visited block


def search(embeddings: DataFrame, is_query: Column, count: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """The `count` nearest rows of each query row, by cosine.

    `embeddings` has vec_id and embedding; other columns are ignored. Vectors that are
    NULL, zero, or hold NULL or non-finite components take no part. All vectors must have
    the same length. Returns query_id, `rank` from 1, vec_id and `score`; ties go to the
    smaller vec_id. A row is never its own neighbour. A query gets fewer than `count` rows
    only if the table has no more. Rows that repeat a vec_id with its vector count once.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(usable(F.col("vector")))
    parts = min(max(PARTITIONS, embeddings.count() // PARTITION_ROWS), MOST_PARTITIONS)
    learned = max(SAMPLE_VECTORS, SAMPLE_PER_PARTITION * parts)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(learned + TRIAL_VECTORS).select("vector").toPandas()
    vectors = unit(np.array(sample["vector"].tolist(), dtype=np.float64)) if len(sample) else np.empty((0, 1))
    held = min(TRIAL_VECTORS, len(vectors) // 5)
    router = fit_router(vectors[held:], parts)
    probes = probes_needed(router, vectors[held:], vectors[:held], count, recall)
    shared = spark.sparkContext.broadcast(router)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Candidates go to their most probable partition, queries to several."""
        for batch in batches:
            if len(batch):
                ranked = shared.value.ranked(unit(np.array(batch["vector"].tolist())), probes)
                yield batch.assign(home=ranked[:, 0], visits=[r.tolist() if q else [] for r, q in zip(ranked, batch["asks"], strict=True)])

    placed = save(rows.mapInPandas(place, "vec_id long, vector array<double>, asks boolean, home int, visits array<int>"), "vector-index")
    best = save(best_of_visits(placed, placed.filter("asks"), count), "vector-nearest")
    # The partitions a query visited may hold too few vectors. Such a query visits all of them.
    short = placed.filter("asks").join(best.filter(F.size("best") >= count), F.col("vec_id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = F.array(*[F.lit(p) for p in range(len(router.layers["lean"]))])
        again = best_of_visits(placed, short.withColumn("visits", everywhere), count)
        best = best.filter(F.size("best") >= count).unionByName(again)
    return best.select("query_id", F.posexplode("best").alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
