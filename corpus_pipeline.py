"""From raw documents to training tokens, one filter after the other.

Each stage takes (spark, documents, folder of tables) and returns the documents that it
keeps, with all their columns; the last one returns token ids. :func:`run` writes every
stage's result to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm import near_copies, piece_transducer, raking, stream_dedup, toxic_spans
from sparkbars.llm.tables import save, whole_text
from sparkbars.sources.klines import read_table


# Wanted shares of tokens, mild enough that most documents stay.
LANGUAGES = {"lang": {"en": 0.58, "de": 0.155, "fr": 0.155, "es": 0.1, raking.OTHER: 0.01}}


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose doc_id is in `kept`; rows without an id stay if any such row does."""
    ids = kept.select(F.col(kept.columns[0]).alias("kept_id"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    tagger = toxic_spans.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    found = toxic_spans.toxicity(spark, tagger)(whole_text())
    return docs.filter(found["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts."""
    kept = _keep(docs, stream_dedup.find_copies(docs).filter("kept").select("id"))
    return kept.dropDuplicates(["doc_id", "text"])  # rows repeated with their id; they already lie together


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return _keep(docs, near_copies.find_near_copies(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that languages meet their target shares, while sources and topics keep theirs."""
    return raking.draw(docs, raking.plan_mix(docs, LANGUAGES)).filter("mix.sampled").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_transducer.encode_documents(docs, piece_transducer.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
