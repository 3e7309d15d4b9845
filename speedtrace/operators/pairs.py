"""Pairs of items that share a group, with large groups split over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(rows: DataFrame, group: str, item: str, first: str, second: str, block: int = 512) -> DataFrame:
    """Each two different items of a group, once for every group that has both; ``first`` is the smaller one.

    ``rows`` holds each item of a group once, without nulls. The items are dealt into blocks of about ``block``. Any two
    blocks meet in a task of their own, so a very large group is the work of many tasks."""
    blocks = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("own", F.pmod(F.xxhash64(item), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = dealt.select(group, F.col("own").alias("left"), F.col("other").alias("right"), F.col(item).alias(first))
    right = dealt.select(group, F.col("other").alias("left"), F.col("own").alias("right"), F.col(item).alias(second))
    return left.join(right, [group, "left", "right"]).where(F.col(first) < F.col(second)).select(group, first, second)
