"""From raw documents to training ids, in five stages.

Each stage takes the documents its predecessor kept and returns those it
keeps; the last one returns the piece ids of each document. ``run`` stores
every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import session
from gridcast.llm import exact_copies, mixture, near_copies, pieces, quality_model, texts


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    texts.prepare(spark)
    model = quality_model.learn(docs, texts.table(spark, data_dir, "labels"))
    return docs.where(quality_model.score_column(model, "text") >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    texts.prepare(spark)
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    texts.prepare(spark)
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    texts.prepare(spark)
    return mixture.mix(docs, (5, 2, 1))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    texts.prepare(spark)
    return pieces.encode(docs, pieces.load(pieces.default_vocabulary()))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = texts.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = session.cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
