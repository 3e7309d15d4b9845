"""Connected components of a graph of links, without ever collecting it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedtrace.llm.tables import stored


def _stars_within(links: DataFrame) -> DataFrame:
    """Turn the links of each partition into stars around the smallest node of each local component."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((root(a), root(b)))
                above[high] = above[low] = low
                above.setdefault(a, low)
                above.setdefault(b, low)
        nodes = [n for n in above if root(n) != n]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "b"])

    return links.select("a", "b").mapInArrow(stars, "a long, b long")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select("b", "least").where("b != least").union(least).toDF("a", "b")


def _has_chains(links: DataFrame) -> bool:
    """Whether a node has two links down, or one down and one up."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(None).cast("long"), F.lit(1)))
    ends = ends.groupBy("node").agg(F.min("down").alias("low"), F.max("down").alias("high"), F.max("up").alias("up"))
    return not ends.where("low < high OR (low IS NOT NULL AND up = 1)").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node but the smallest of each component, which names it.

    Each partition first makes stars of its own links. Two contractions then join the stars of different partitions,
    in a number of steps that grows with the logarithm of what is left."""
    links = stored(_stars_within(links), "links")
    while _has_chains(links):
        links = stored(_stars_within(_small_star(_large_star(links))), "links")
    return links.distinct().toDF("node", "component")
