"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

The plan places counts of equal lengths, not documents: its size depends on the sequence length alone. Each piece
is then numbered among the pieces of its length and takes the planned place of that number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speedtrace.llm.tables import corpus_table, shielded, stored
from speedtrace.llm.token_files import with_end_ids
from speedtrace.llm.wordcodec import library_codec, tokenizer_path

SEQUENCE_TOKENS = 2048
PLAN_SCHEMA = "_length int, _first long, _per_sequence int, _sequence long, _offset int"


def plan_by_length(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first, per_sequence, sequence, offset): from number `first` on, pieces of this length
    go `per_sequence` to a sequence, beginning at `sequence` and at `offset` inside each."""
    runs: list[tuple[int, int, int, int, int]] = []
    open_groups: dict[int, list[tuple[int, int]]] = {}  # free tokens -> [(first sequence, number of sequences)]
    made = 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        fitting = [free for free in sorted(open_groups) if free >= length]
        while left:
            if fitting:
                free = fitting[0]
                first, many = open_groups[free].pop()
                if not open_groups[free]:
                    del open_groups[free]
                    fitting.pop(0)
            else:
                free, first, many = capacity, made, -(-left // (capacity // length))
                made += many
            each = free // length
            full = min(many, left // each)
            if full:
                runs.append((length, placed, each, first, capacity - free))
                placed, left = placed + full * each, left - full * each
                _open(open_groups, free - each * length, first, full)
            if left and full < many:
                runs.append((length, placed, left, first + full, capacity - free))
                _open(open_groups, free - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            _open(open_groups, free, first + full, many - full)
    return runs


def _open(groups: dict[int, list[tuple[int, int]]], free: int, first: int, many: int) -> None:
    if free and many:
        groups.setdefault(free, []).append((first, many))


def _numbered(pieces: DataFrame, length: str) -> DataFrame:
    """Number the pieces of each length within their partition."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            lengths = batch[length].to_numpy(zero_copy_only=False).astype(np.int64)
            if len(lengths) == 0:
                continue
            seen = np.concatenate([seen, np.zeros(max(0, lengths.max() + 1 - len(seen)), np.int64)])
            order = np.argsort(lengths, kind="stable")
            firsts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
            groups = np.diff(np.append(firsts, len(order)))
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order)) - np.repeat(firsts, groups) + seen[lengths[order]]
            seen[lengths[order][firsts]] += groups
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(order), part, np.int32)), pa.array(number)],
                                             [*batch.schema.names, "_part", "_number"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.mapInArrow(number, f"{columns}, _part int, _number long")


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `capacity` tokens, using as few sequences as best fit does.

    Pieces in a sequence follow one another from offset 0 without gaps. All columns are kept; own columns named
    sequence_id or offset are replaced. Pieces without a length, or of no tokens, get nulls. A length over the
    capacity is an error. An empty table gives an empty table."""
    pieces, unshielded = shielded(pieces.drop("sequence_id", "offset"))
    names = pieces.columns
    size = F.when(F.col(length) > capacity, F.raise_error(F.lit(f"a piece is longer than {capacity} tokens"))).otherwise(
        F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0))).cast("int")
    rows = stored(_numbered(pieces.withColumn("_length", size), "_length"), "packing")

    by_part = rows.groupBy("_length", "_part").agg(F.count("*").alias("_many"))
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("_length", "_part", F.coalesce(F.sum("_many").over(earlier), F.lit(0)).alias("_before"))
    # At most `capacity` rows come to the driver: one for each length.
    counts = {r[0]: r[1] for r in by_part.where("_length > 0").groupBy("_length").agg(F.sum("_many")).collect()}
    plan = np.array(sorted(plan_by_length(counts, capacity)), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * (1 << 50) + plan[:, 1]
        for batch in batches:
            lengths = batch["_length"].to_numpy().astype(np.int64)
            numbers = batch["_number"].to_numpy() + batch["_before"].to_numpy()
            run = np.searchsorted(keys, lengths * (1 << 50) + numbers, "right") - 1
            none = lengths <= 0
            if len(plan):
                _, first, each, sequence, offset = plan[np.maximum(run, 0)].T
                sequence, offset = sequence + (numbers - first) // each, offset + (numbers - first) % each * lengths
            else:
                sequence = offset = np.zeros(len(none), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(sequence, mask=none), pa.array(offset, mask=none)],
                [*names, "sequence_id", "offset"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return unshielded(rows.join(before, ["_length", "_part"]).mapInArrow(place, f"{columns}, sequence_id long, offset long"))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text (null: empty) with an end id and cut what is longer than `capacity`.

    The first piece of a long document takes the remainder, all others are full. Returns the columns of docs but
    text, then piece, start, length and ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit
    integers; own columns of these names are replaced."""
    path = tokenizer_path(tokenizer)
    docs = docs.drop("piece", "start", "length", "ids_crc32")
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = library_codec(path)
        for batch in batches:
            others = batch.select([f.name for f in kept])
            for at, ids, offsets in codec.slices(batch["text"]):
                ids, offsets = with_end_ids(ids, offsets)
                data = memoryview(ids.astype("<u4").tobytes())
                sizes = np.diff(offsets)
                many = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), many)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
                ends = sizes[doc] - (many[doc] - 1 - piece) * capacity
                starts = np.maximum(ends - capacity, 0)
                base = offsets[:-1][doc]
                crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(base + starts, base + ends)]
                yield pa.RecordBatch.from_arrays(
                    [*others.take(pa.array(doc + at)).columns, pa.array(piece.astype(np.int32)), pa.array(starts),
                     pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    [*others.schema.names, "piece", "start", "length", "ids_crc32"])
        codec.forget()

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(cut, f"{columns}piece int, start long, length long, ids_crc32 long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of the corpus into sequences of 2048 tokens."""
    return pack(token_pieces(corpus_table(spark, folder, "documents").select("doc_id", "text")))
