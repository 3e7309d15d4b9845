"""The corpus tables of a folder, and tables written between the steps of a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.session import work_folder


BROADCAST_ROWS = 1_000_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then neither repeat the work nor depend on an executor that may be lost, and row numbers given
    before the write stay the same."""
    path = f"{work_folder(frame.sparkSession, purpose)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def enclosed(docs: DataFrame) -> DataFrame:
    """The columns of a table as fields of one column, `own`, so that columns added for a while can't clash with them."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"))


def shielded(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename the columns that begin with an underscore, as those of the operators' steps do, and give the way back."""
    own = {c: f"own column {c}" for c in docs.columns if c.startswith("_")}
    return docs.withColumnsRenamed(own), lambda rows: rows.withColumnsRenamed({new: old for old, new in own.items()})


def numbered(docs: DataFrame) -> DataFrame:
    """Number the rows of a stored table by their place in it (`_row`), the same in every read."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def join_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join numbered documents with a stored table of row numbers.

    While these are at most a million they go to all tasks, so that the texts stay where they are; else both sides are
    shuffled."""
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, "_row", how)
