"""Exact top-k search by distributed histogram selection.

Blocks of queries are scored against blocks of candidates. Each round counts the scores of every query in the
buckets of a histogram, sums the counts over all candidates, and narrows the query's range to the bucket that holds
its k-th highest score, until that score is known exactly. A last pass keeps the scores from there on and breaks ties
by id. Only counts and final results travel, never the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speedtrace.llm.tables import corpus_table, stored

SCALE = 256
BUCKETS = 512
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
NO_ID = np.iinfo(np.int64).max
_BLOCK = "block long, ids binary, rows binary, vectors binary, width int, norm double"


def integer_components(vector: Column) -> Column:
    """floor(256 * x) of each component, or null if the vector or one of its components is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, whole)


def vector_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack rows (id, row, vector) into blocks of at most `size` rows; shorter vectors are filled up with zeros."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                lists = part["vector"]
                ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                sizes = np.diff(ends)
                block = np.zeros((len(part), max(1, sizes.max())))
                block[np.repeat(np.arange(len(part)), sizes), np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)] = lists.flatten().to_numpy()
                ids = part["id"].fill_null(NO_ID).to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "block": made, "ids": ids.tobytes(), "rows": part["row"].to_numpy().tobytes(), "vectors": block.tobytes(),
                    "width": block.shape[1], "norm": float(np.sqrt((block**2).sum(1).max()))}],
                    schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("rows", pa.binary()), ("vectors", pa.binary()),
                                      ("width", pa.int32()), ("norm", pa.float64())]))
                made += 1

    return vectors.select("id", "row", "vector").mapInArrow(blocks, _BLOCK)


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores of all queries against all candidates, query rows, candidate ids); a query's own row scores -inf."""
    rows, own_rows = np.frombuffer(row["rows"], np.int64), np.frombuffer(row["q_rows"], np.int64)
    candidates = np.frombuffer(row["vectors"]).reshape(len(rows), -1)
    queries = np.frombuffer(row["q_vectors"]).reshape(len(own_rows), -1)
    width = min(candidates.shape[1], queries.shape[1])
    scores = queries[:, :width] @ candidates[:, :width].T
    order = np.argsort(rows)
    at = order[np.minimum(np.searchsorted(rows, own_rows, sorter=order), len(rows) - 1)]
    own = np.flatnonzero(rows[at] == own_rows)
    scores[own, at[own]] = -np.inf
    return scores, own_rows, np.frombuffer(row["ids"], np.int64)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i].as_buffer() if pa.types.is_binary(batch[name].type) else batch[name][i].as_py()
                   for name in batch.schema.names}


def _top_buckets(k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            scores, queries, _ = _scores(row)
            low, step = (np.frombuffer(row[c])[:, None] for c in ("low", "step"))
            with np.errstate(invalid="ignore"):
                bucket = np.floor((scores - low) / step)
            inside = (bucket >= 0) & (scores < np.frombuffer(row["top"])[:, None])
            query, _ = np.nonzero(inside)
            counts = np.bincount(query * BUCKETS + bucket[inside].astype(np.int64), minlength=len(queries) * BUCKETS)
            counts = counts.reshape(-1, BUCKETS)
            # Buckets under this block's own k-th score can't hold the k-th score of all.
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, found = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays([pa.array(queries[query]), pa.array(found), pa.array(counts[query, found])],
                                             ["query_row", "bucket", "many"])

    return count


def _winners(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            scores, queries, ids = _scores(row)
            query, candidate = np.nonzero((scores >= np.frombuffer(row["low"])[:, None]) & np.isfinite(scores))
            score, found = scores[query, candidate].astype(np.int64), ids[candidate]
            order = np.lexsort((found, -score, query))
            firsts = np.searchsorted(query[order], query[order])
            order = order[np.arange(len(order)) - firsts < k]
            yield pa.RecordBatch.from_arrays([
                pa.array(queries[query[order]]), pa.array(found[order], mask=found[order] == NO_ID), pa.array(score[order])],
                ["query_row", "vec_id", "score"])

    return best


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k highest integer inner products of each query row with all other rows.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, null last. A query with fewer
    than k other rows gets all of them. Null vectors and those with null or non-finite components take no part.
    Scores are exact while they stay under 2^53. Rows that repeat an id count as rows of their own."""
    rows = stored(vectors.select(F.col(vec_id).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                                 integer_components(F.col(vector)).alias("vector"), is_query.alias("query"))
                  .where("vector IS NOT NULL"), "topk-vectors")
    candidates = stored(vector_blocks(rows, CANDIDATE_BLOCK), "topk-candidates")
    queries = stored(vector_blocks(rows.where("query"), QUERY_BLOCK), "topk-queries")
    largest = candidates.agg(F.max("norm")).first()[0] or 0.0

    copies = queries.select(F.col("block").alias("q_block"), F.col("rows").alias("q_rows"), F.col("vectors").alias("q_vectors"))

    def narrowed(ranges: DataFrame) -> DataFrame:
        """Pairs of blocks with the present range of each query."""
        return (candidates.join(ranges.join(copies, "q_block"))
                .select("ids", "rows", "vectors", "q_rows", "q_vectors", "low", "top", "step"))

    def first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            own = np.frombuffer(row["q_rows"], np.int64)
            reach = np.floor(np.sqrt((np.frombuffer(row["q_vectors"]).reshape(len(own), -1) ** 2).sum(1)) * largest) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(own), row["q_block"])), pa.array(np.arange(len(own))), pa.array(own), pa.array(-reach),
                pa.array(reach + 1), pa.array(np.ceil((2 * reach + 1) / BUCKETS)), pa.array(np.zeros(len(own), np.int64))],
                ["q_block", "place", "query_row", "low", "top", "step", "above"])

    state = stored(copies.mapInArrow(first_ranges, "q_block long, place long, query_row long, low double, top double, step double, above long"),
                   "topk-ranges")
    return _select(state, narrowed, rows, k)


def _select(state: DataFrame, narrowed, rows: DataFrame, k: int) -> DataFrame:
    def packed(state: DataFrame) -> DataFrame:
        """The ranges of a block's queries as arrays; a block has a fixed number of queries."""
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([
                    batch["q_block"], *(pa.array([np.array(x.as_py(), float).tobytes() for x in batch[c]], pa.binary()) for c in ("low", "top", "step"))],
                    ["q_block", "low", "top", "step"])

        ranges = state.groupBy("q_block").agg(F.sort_array(F.collect_list(F.struct("place", "low", "top", "step"))).alias("r"))
        return ranges.select("q_block", "r.low", "r.top", "r.step").mapInArrow(pack, "q_block long, low binary, top binary, step binary")

    while True:
        counts = narrowed(packed(state)).mapInArrow(_top_buckets(k), "query_row long, bucket long, many long")
        counts = counts.groupBy("query_row", "bucket").agg(F.sum("many").alias("many"))
        down = Window.partitionBy("query_row").orderBy(F.desc("bucket"))
        reached = counts.join(state.select("query_row", F.col("above").alias("before")), "query_row").withColumn(
            "total", F.col("before") + F.sum("many").over(down))
        found = reached.where((F.col("total") >= k) & (F.col("total") - F.col("many") < k)).select(
            "query_row", "bucket", (F.col("total") - F.col("many")).alias("over"))
        # Without a k-th score every score counts: the range stays at its lower end.
        state = stored(state.join(found, "query_row", "left").select(
            "q_block", "place", "query_row", (F.col("low") + F.coalesce("bucket", F.lit(0)) * F.col("step")).alias("low"),
            (F.col("low") + (F.coalesce("bucket", F.lit(0)) + 1) * F.col("step")).alias("top"),
            F.when(F.col("bucket").isNull(), 1.0).otherwise(F.ceil(F.col("step") / BUCKETS).cast("double")).alias("step"),
            F.coalesce("over", "above").alias("above"), (F.col("bucket").isNull() | (F.col("step") == 1)).alias("exact")), "topk-ranges")
        if state.where("NOT exact").isEmpty():
            break
        state = state.drop("exact")

    best = narrowed(packed(state)).mapInArrow(_winners(k), "query_row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(rows.where("query").select(F.col("row").alias("query_row"), F.col("id").alias("query_id")), "query_row")
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all vectors for every vector whose id is divisible by 50."""
    vectors = corpus_table(spark, folder, "embeddings")
    return top_k(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)
