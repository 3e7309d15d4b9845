"""Token ids of a corpus in ORC files, ordered by document id.

ORC stores the ids with integer run-length encoding in stripes, each with row indexes and a Bloom filter on the
document id. Readers split the files by stripe, and a search for some ids skips stripes by their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speedtrace.llm.tables import corpus_table
from speedtrace.llm.wordcodec import library_codec, tokenizer_path
from speedtrace.session import work_folder

END_ID = 0
STRIPE_BYTES = 64 << 20
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids", pa.list_(pa.int32()))])


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to every text's ids."""
    out = np.insert(ids, offsets[1:], end_id)
    return out, offsets + np.arange(len(offsets))


def encoded_rows(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode the texts of each partition in its order, with the place of each document in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before, codec = TaskContext.get().partitionId(), 0, library_codec(tokenizer)
        for batch in batches:
            for at, ids, offsets in codec.slices(batch["text"]):
                ids, offsets = with_end_ids(ids, offsets)
                n = len(offsets) - 1
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, n), pa.array(np.full(n, part, np.int32)), pa.array(before + offsets[:-1]),
                    pa.array(np.diff(offsets)), lists], schema=_ARROW)
                before += int(offsets[-1])

    return docs.mapInArrow(encode, FILE_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, partitions: int | None = None) -> None:
    """Encode every whole text, add an end id, and write the ids in ascending order of doc_id.

    A null text counts as empty, null ids come first, and rows that share an id follow the hash of their text.
    Columns other than doc_id and text are not used."""
    spark = docs.sparkSession
    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
               .sortWithinPartitions(*keys))
    (encoded_rows(ordered, tokenizer_path(tokenizer)).write.format("orc")
     .option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .save(path))


def read_token_files(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Documents of the files with `start`, the number of ids of all documents before each.

    A condition on doc_id reaches the files, where the row indexes and Bloom filters skip stripes."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("ids_in_part"))
    # One row for each written partition: few enough for one task to add them up and for all tasks to know.
    before = sizes.select("part", (F.sum("ids_in_part").over(Window.orderBy("part")) - F.col("ids_in_part")).alias("before"))
    found = rows if where is None else rows.where(where)
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace ids by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != "ids"]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            flat, ends = memoryview(lists.values.to_numpy().astype("<u4").tobytes()), lists.offsets.to_numpy().astype(np.int64) * 4
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(crcs, pa.int64())],
                                             [*(f.name for f in kept), "ids_crc32"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids_crc32 long"])
    return rows.mapInArrow(checksums, schema)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back, and return each document's place and checksum."""
    path = f"{work_folder(spark, 'token-files')}/ids"
    write_token_files(corpus_table(spark, folder, "documents"), path)
    return id_checksums(read_token_files(spark, path))
