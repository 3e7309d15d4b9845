"""Compression of vectors to a few bytes, with distances looked up in dictionaries of values.

Vectors are cut into parts, and a codebook for each position of a part keeps 64 typical ones. Components are whole
numbers that recur often. So the distinct values of each dimension form a dictionary, and one table holds the squared
difference of each value to that dimension in every codebook entry. The distances of a part are then sums of table rows,
gathered by the codes of its values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedtrace.llm.tables import BROADCAST_ROWS, corpus_table, enclosed, stored
from speedtrace.llm.topk_search import integer_components

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 4096
LARGEST = 1 << 24  # of a component; squared differences then add up within 64 bits
HOT_ROWS = 1_000_000


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of some vectors, the lower one of equally near ones, and its squared distance.

    `codebooks` has the axes part, entry, dimension within the part."""
    parts, entries, width = codebooks.shape
    codes, distances = np.empty((len(vectors), parts), np.uint8), np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        sums = np.zeros((len(vectors), entries), np.int64)
        for i in range(width):
            coded = pa.array(vectors[:, part * width + i]).dictionary_encode()
            table = (coded.dictionary.to_numpy()[:, None] - codebooks[part, :, i]) ** 2
            sums += table[coded.indices.to_numpy()]
        codes[:, part] = sums.argmin(1)
        distances[:, part] = sums[np.arange(len(sums)), codes[:, part]]
    return codes, distances


def _blocks(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(vectors), BLOCK_ROWS):
        some = vectors.slice(at, BLOCK_ROWS)
        yield at, some.flatten().to_numpy().reshape(len(some), -1)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the whole-number vectors of `rows` (id, vector), with the axes part, entry, dimension.

    They begin with the vectors of the smallest ids. In each round every entry moves to the mean of the parts that are
    nearest to it, rounded down; one without parts stays. Tasks send sums and counts, whose number is that of the codebooks' values."""
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    start = np.array([r[0] for r in first], np.int64)
    if not start.size:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            _, many, width = codebooks.shape
            sums = np.zeros((parts * many, width + 1), np.int64)
            for batch in batches:
                for _, vectors in _blocks(batch["vector"]):
                    slots = nearest_entries(vectors, codebooks)[0] + many * np.arange(parts)
                    np.add.at(sums, slots.ravel(), np.insert(vectors.reshape(-1, width), width, 1, axis=1))
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        totals = rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        sums.ravel()[totals["place"].to_numpy()] = totals["total"].to_numpy()
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Add code, error and codebooks_sha256 to vectors.

    A component x counts as floor(256 * x). `code` has two hexadecimal digits for the codebook entry of each part, `error`
    the squared distance to these entries, and `codebooks_sha256` names the codebooks: the digest of their values by part,
    entry and dimension, joined by commas. Null and empty vectors and those with null or non-finite components are left out.
    A vector of another length than the others, one that can't be cut into equal parts, and a component beyond 2^24 are errors.
    Ids may repeat. All columns are kept; own columns of the three names are replaced."""
    added = ["code", "error", "codebooks_sha256"]
    vectors = enclosed(vectors.drop(*added)).select("own", F.col("own")[vec_id].alias("id"), integer_components(F.col("own")[vector]).alias("vector")).where("size(vector) > 0")
    size = vectors.select(F.size("vector")).first()
    wrong = (F.size("vector") != (size or [0])[0]) | (F.size("vector") % parts != 0) | F.exists("vector", lambda x: F.abs(x) > LARGEST)
    rows = stored(vectors.withColumn("vector", F.when(
        wrong, F.raise_error(F.lit("vectors need one length, a multiple of the number of parts, and components up to 2^24"))).otherwise(
        F.col("vector").cast("array<long>"))), "vector-codes")
    codebooks = fit_codebooks(rows, parts)
    name = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in _blocks(batch["vector"]):
                codes, distances = nearest_entries(some, codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch["own"].slice(at, len(some)), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(distances.sum(1))],
                    ["own", "code", "error"])

    coded = StructType().add("own", rows.schema["own"].dataType).add("code", "string").add("error", "long")
    return rows.select("own", "vector").mapInArrow(code, coded).select("own.*", "code", "error", F.lit(name).alias("codebooks_sha256"))


def with_group_totals(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of a value over all rows of the same group; rows without a group are one.

    Totals of few groups go to every task. Among many, only those of groups over a million rows do, so that no task gets all
    rows of such a group."""
    sums = stored(rows.groupBy(group).agg(F.sum(value).alias(total), F.count("*").alias("many")), "group-totals")

    def joined(rows: DataFrame, sums: DataFrame) -> DataFrame:
        sums = sums.select(F.col(group).alias("same"), total)
        return rows.join(sums, F.col(group).eqNullSafe(F.col("same"))).drop("same")

    if sums.count() <= BROADCAST_ROWS:
        return joined(rows, F.broadcast(sums))
    hot = F.broadcast(sums.where(F.col("many") > HOT_ROWS))
    rest = rows.join(hot.select(F.col(group).alias("same")), F.col(group).eqNullSafe(F.col("same")), "left_anti")
    return joined(rows, hot).union(joined(rest, sums))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding of the corpus; with the error of all embeddings of the same label."""
    rows = stored(compress(corpus_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")).drop("embedding"), "embedding-codes")
    return with_group_totals(rows, "label", "error", "label_error").drop("label")
