"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.exact_dedup import drop_copies
from speedtrace.llm.language_id import drop_unidentified
from speedtrace.llm.near_dedup import drop_near_copies
from speedtrace.llm.packing import pack, token_pieces
from speedtrace.llm.quality import drop_rejected
from speedtrace.llm.tables import corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic, judged with the folder's labels."""
    return drop_rejected(docs, corpus_table(spark, sf_dir, "labels"), F.col("source"), F.col("lang"))


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus' languages."""
    return drop_unidentified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack(token_pieces(docs.select("doc_id", "text")))


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what a stage returns is written before the next reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
