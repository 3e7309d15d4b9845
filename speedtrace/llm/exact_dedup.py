"""Exact deduplication of whole texts, safe for groups of copies of any size.

Copies are combined three times: each task combines its own, then salted groups combine those of many tasks, and
last the winners of the salts meet. A group as large as a third of the table so sends one row for each task, not one
for each copy. Every stage groups by the full text beside its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.tables import corpus_table, shielded

SALTS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every document.

    Texts are equal when they are so without white space. Of equal texts the one with the most characters stays,
    then the one with the smallest doc_id (null last), then the first row of the table, so exactly one row of each
    group has `kept`. All columns are kept; own columns of the four names are replaced. `docs` has to be a stored
    table, since rows that tie in all else are told apart by their place in it."""
    docs, unshielded = shielded(docs.drop("keep_id", "group_size", "kept", "text_sha256"))
    body = normalised(F.col("text"))
    # The largest value wins: most characters, then smallest id, then first place.
    claim = F.struct(F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), (-F.col("doc_id")).alias("id"),
                     (-F.monotonically_increasing_id()).alias("place"))
    keyed = docs.withColumns({"_body": body, "_claim": claim}).withColumns(
        {"text_sha256": F.sha2("_body", 256), "_check": F.xxhash64("_body")})
    by_task = (keyed.withColumn("_salt", F.spark_partition_id() % salts)
               .groupBy("text_sha256", "_check", "_salt", "_body").agg(F.max("_claim").alias("_claim"), F.count("*").alias("_rows")))
    groups = (by_task.groupBy("text_sha256", "_check", "_body")
              .agg(F.max("_claim").alias("_best"), F.sum("_rows").alias("group_size")).drop("_body"))
    members = keyed.drop("_body")
    return unshielded(members.join(groups, ["text_sha256", "_check"]).select(
        *(members[f"`{c}`"] for c in docs.columns), (-F.col("_best.id")).alias("keep_id"), "group_size",
        (F.col("_claim.place") == F.col("_best.place")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of docs."""
    return mark_copies(docs).where("kept").select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus: which copy of its text stays."""
    return mark_copies(corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
