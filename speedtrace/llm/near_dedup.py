"""Near-duplicate documents by SetSketch registers.

The sketch of a document's shingles is an array of exponentially spaced, truncated minima of random hashes. Registers
of two sets agree about as often as their similarity, and the sketch of a union is the register-wise maximum. Documents
that share all registers of a band are candidates; the likelihood of how the registers of a pair compare gives its
similarity, and what it leaves is confirmed on the full sets of shingles.

A large group of copies must not be compared pair by pair. In each round the members of a band's bucket are compared
with one pivot, and linked documents become one component. Only pairs in different components are compared later, and
at the end all of these are, so that no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.components import connected
from speedtrace.llm.shingles import mixed, shingle_sets
from speedtrace.llm.tables import corpus_table, join_rows, numbered, shielded, stored

SIMILARITY = 75  # percent
BANDS, ROWS = 40, 5
BLOCK = 1024  # members of a bucket that meet in one task
BASE = 1.001
LOWEST = 4000  # registers of a set of one element, so that truncation at 0 is rare
PIVOT_ROUNDS = 2
PIVOTS = 6  # compared with each node in the rounds after the first
# An estimate from 200 registers is off by 0.03 on average at 0.75, so this loses one true pair in 10^5.
LEAST_ESTIMATE = 0.62
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes as 16-bit registers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        np.minimum(least, np.multiply.outer(shingles[at : at + 512], _FACTORS).min(0), out=least)
    exponential = -np.log1p(-np.minimum((least.astype(np.float64) + 0.5) / 2.0**64, 1 - 2.0**-53))
    return np.clip(np.floor(1 + LOWEST - np.log(exponential) / np.log(BASE)), 0, 32767).astype(np.int16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, given their registers and sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (a_size / (a_size + b_size))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    up, down = chance(u - (1 - u) * grid), chance(1 - u - u * grid)
    likelihood = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return grid[np.arange(len(grid)), likelihood.argmax(1)]


def _sketched(docs: DataFrame) -> DataFrame:
    """Sketch each row's text. `node` is a hash of the whole set, the same for equal sets, null for an empty one."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, last = [], [], [], {}
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                node = int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True) if len(shingles) else None
                if node not in last:
                    last[node] = registers(shingles).tobytes() if len(shingles) else None
                nodes.append(node)
                sketches.append(last[node])
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(sketches, pa.binary())], ["_row", "doc_id", "n_shingles", "node", "sketch"])

    return docs.select("_row", F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "_row long, doc_id long, n_shingles long, node long, sketch binary")


def _bucket_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for the registers of each band of each sketch."""
    values = sketches.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(65537) + values[:, :, row])
    return keys.view(np.int64)


def _bands(sketched: DataFrame) -> DataFrame:
    """(bucket, node) for each band of each sketch."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _bucket_keys(np.frombuffer(b"".join(x.as_py() for x in batch["sketch"]), np.int16).reshape(-1, BANDS * ROWS))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(batch["node"].to_numpy(), BANDS))],
                                             ["bucket", "node"])

    return sketched.where("node IS NOT NULL").select("node", "sketch").mapInArrow(buckets, "bucket long, node long")


def _likely(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs whose registers make the similarity possible."""
    if not len(batch):
        return batch
    a, b = (np.frombuffer(b"".join(x.as_py() for x in batch[c]), np.int16).reshape(len(batch), -1) for c in ("a_sketch", "b_sketch"))
    return batch.filter(pa.array(estimated_similarity(a, b, batch["a_size"].to_numpy(), batch["b_size"].to_numpy()) >= LEAST_ESTIMATE))


def _with_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def _similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose estimate, then whose full sets, reach the similarity."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_likely, batches):
            linked = []
            for a, b in zip(shingle_sets(batch["a_text"]), shingle_sets(batch["b_text"])):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_nodes(pairs, nodes, "sketch", "size", "text").mapInArrow(confirmed, "a long, b long")


def _links(sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, component) of all nodes that are linked with a smaller one."""
    entries = _bands(sketched)
    # Equal sets share a node, so a bucket with two different nodes has a smallest and a largest one.
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    entries = stored(entries.join(shared, "bucket").distinct(), "near-entries")
    first = sketched.join(entries.select("node").distinct(), "node").groupBy("node").agg(F.min("_row").alias("_row"))
    first = stored(first, "near-rows")
    texts = join_rows(docs.select("_row", "text"), first, "inner")
    nodes = stored(texts.join(sketched.select("_row", "sketch", F.col("n_shingles").alias("size")), "_row").drop("_row"), "near-nodes")

    members, links = entries.withColumn("component", F.col("node")), None
    for turn in range(PIVOT_ROUNDS + 1):
        if turn < PIVOT_ROUNDS:
            pivots = members.groupBy("bucket").agg(F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("p"))
            pairs = members.join(pivots, "bucket").where("component != p.component").groupBy("node", F.col("p.node").alias("pivot")).count()
            # A node has a pivot in each band at most; those that it shares most bands with are the most similar.
            best = F.slice(F.sort_array(F.collect_list(F.struct("count", "pivot")), asc=False), 1, PIVOTS if turn else 1)
            pairs = pairs.groupBy("node").agg(best.alias("best")).select(F.col("node").alias("a"), F.explode("best.pivot").alias("b"))
            found = stored(_similar(pairs, nodes), "near-links")
        else:
            found = stored(_links_across(members, nodes), "near-links")
        if links is not None and found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        linked = connected(links)
        members = entries.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return linked


def _links_across(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links between nodes that share a bucket but no component.

    Members of a bucket meet in blocks, so that a large bucket is the work of many tasks, and no pair leaves its task
    unless it is a link."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("many"), F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("many") / BLOCK).cast("int")
    split = members.join(sizes.where("low < high").select("bucket", blocks.alias("blocks")), "bucket").join(nodes, "node")
    split = split.withColumn("own", F.pmod(F.hash("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        band_keys, own = table["bucket"][0].as_py(), table["own"].to_numpy()
        node, component, size = (table[c].to_numpy() for c in ("node", "component", "size"))
        sketches = np.frombuffer(b"".join(x.as_py() for x in table["sketch"]), np.int16).reshape(len(node), -1)
        band = int(np.flatnonzero(_bucket_keys(sketches[:1])[0] == band_keys)[0])
        sets, links = list(shingle_sets(table["text"].combine_chunks())), []
        across = table["first"][0].as_py() != table["second"][0].as_py()
        for i in range(len(node) - 1):
            rest = np.arange(i + 1, len(node))
            # Pairs within a block are the work of that block's own task.
            rest = rest[(component[rest] != component[i]) & ((own[rest] != own[i]) | (not across))]
            equal = sketches[rest] == sketches[i]
            # A pair that shares several buckets is compared in the first of them.
            rest = rest[(equal.sum(1) >= LEAST_ESTIMATE * equal.shape[1]) & (equal.reshape(len(rest), BANDS, ROWS).all(2).argmax(1) == band)]
            for j in rest[100 * np.minimum(size[rest], size[i]) >= SIMILARITY * np.maximum(size[rest], size[i])]:
                if component[i] == component[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= SIMILARITY * (size[i] + size[j] - common):
                    links.append((node[i], node[j]))
                    component = np.where(component == component[j], component[i], component)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return split.groupBy("bucket", "first", "second").applyInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """(_row, doc_id, n_shingles, component_id, kept) for documents numbered by _row.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or more; a text of
    fewer words is one shingle. component_id is the smallest doc_id reached by links. One row of each component has
    `kept`: that with the smallest doc_id (null last), then the first. Null texts and texts without words are linked
    with nothing. Sets are told apart by a 64-bit hash."""
    sketched = stored(_sketched(docs), "near-sketches")
    linked = _links(sketched, docs)
    rows = sketched.drop("sketch").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    best = rows.where("node IS NOT NULL").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"))
    alone = F.col("best").isNull()
    return rows.join(best, "component", "left").select(
        "_row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        (alone | (F.col("_row") == F.col("best._row"))).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns of docs, which has to be a stored table."""
    docs, unshielded = shielded(docs)
    rows = numbered(docs)
    dropped = stored(group_near_copies(rows).where("NOT kept").select("_row"), "near-dropped")
    return unshielded(join_rows(rows, dropped, "left_anti").drop("_row"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus: its group of near copies, and whether it stays."""
    return group_near_copies(numbered(corpus_table(spark, folder, "documents").select("doc_id", "text"))).drop("_row")
