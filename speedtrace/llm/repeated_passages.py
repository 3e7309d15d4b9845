"""Removal of passages that an earlier document has, too, found from blocks of words at fixed places.

Every text is cut into blocks of 7 words that don't overlap, and these are indexed by hash. Any 13 words in a row hold a
whole block, wherever they stand. So a passage that two texts share shows when the index is probed with the 7 words
from every place of every text. Around each hit the windows of 13 words are compared by hashes of their own, and
repeated windows side by side make up the longest equal passage.

A passage can stand in a large part of all documents, so its places are never paired. Each task settles what its own
texts tell and sends one entry for each distinct run of words, a few bytes in a packed column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedtrace.llm.shingles import hashed_words, rolled, split_words, text_slices
from speedtrace.llm.tables import corpus_table, enclosed, numbered, stored

WINDOW_WORDS = 13
BUCKET_BYTES = 12_000_000  # text whose entries meet in one bucket: about 2 million
GROUP_BITS = 12  # findings of 4096 neighbouring documents travel together
NO_ID = np.iinfo(np.int64).max
_ENTRIES = pa.schema([("bucket", pa.int64()), ("many", pa.int32()), ("rows", pa.binary()), ("places", pa.binary()),
                      ("hashes", pa.binary()), ("ranks", pa.binary())])
_FOUND = pa.schema([("documents", pa.int64()), ("many", pa.int32()), ("rows", pa.binary()), ("places", pa.binary())])


def packed(values: np.ndarray) -> bytes:
    """Whole numbers compressed by their differences, bytes of equal weight side by side."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), codec="lz4_raw", asbytes=True)


def unpacked(data: pa.Scalar, many: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), many * width, codec="lz4_raw"), np.uint8).reshape(width, many)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values of an array begins, and its length."""
    firsts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return firsts, np.diff(np.append(firsts, len(keys)))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _found(rows: np.ndarray, places: np.ndarray) -> list[tuple]:
    """Places in documents, packed by groups of neighbouring documents."""
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    return [(int(rows[a]) >> GROUP_BITS, int(n), packed(rows[a : a + n]), packed(places[a : a + n])) for a, n in zip(*_runs(rows >> GROUP_BITS))]


class Words:
    """The words of some texts end to end: the hash of each, its text, and its place there."""

    def __init__(self, texts: pa.Array):
        distinct, codes, self.offsets = split_words(texts)
        self.hashes = hashed_words(distinct)[codes]
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.places = (np.arange(len(codes)) - self.offsets[self.text]).astype(np.int32)

    def whole(self, width: int) -> np.ndarray:
        """Whether `width` words of one text begin at each place."""
        return np.arange(width, len(self.text) + width) <= self.offsets[self.text + 1]

    def marked(self, spans: pa.Array) -> np.ndarray:
        """Whether each place is in the spans of its text."""
        steps = np.zeros(len(self.text) + 1, np.int32)
        for start, span in zip(self.offsets, spans):
            if span.is_valid:
                first, many = np.frombuffer(span.as_buffer(), np.int32).reshape(-1, 2).T
                np.add.at(steps, start + first, 1)
                np.subtract.at(steps, start + first + many, 1)
        return np.cumsum(steps[:-1]) > 0


class Search(NamedTuple):
    """A comparison of all texts by hashes.

    `entries` gives the hash, rank and place of what a task sends, and the places that it finds without the others;
    `decide` tells which of a bucket's entries, sorted by hash, are found."""

    entries: Callable[[Words, int, np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    decide: Callable[[np.ndarray, np.ndarray], np.ndarray]
    hash_kind: type
    rank_kind: type


def _probes(words: Words, window: int, ids: np.ndarray, hits: None):
    """The distinct runs of block length from any place, ranked 0 if one is an indexed block. Runs that recur are hits."""
    block = (window + 1) // 2
    at = np.flatnonzero(words.whole(block))
    hashes = rolled(words.hashes, block)[at]
    order = np.argsort(hashes, kind="stable")
    firsts, many = _runs(hashes[order])
    inside = (words.places[at] % block > 0).astype(np.int8)[order]
    return hashes[order[firsts]], np.minimum.reduceat(inside, firsts) if len(order) else inside, at[order[firsts]], at[order[np.repeat(many, many) > 1]]


def _hits(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Runs of words that several tasks have, one of them as an indexed block."""
    firsts, many = _runs(hashes)
    return np.repeat((many > 1) & (np.minimum.reduceat(ranks, firsts) == 0), many)


def _windows(words: Words, window: int, ids: np.ndarray, hits: np.ndarray):
    """The windows around hits, ranked by document id. Those that an earlier one of these texts has, too, are found."""
    before = np.concatenate([[0], np.cumsum(hits)])
    ends = np.minimum(np.arange(len(hits)) + window - (window + 1) // 2 + 1, len(hits))
    at = np.flatnonzero(words.whole(window) & (before[ends] > before[:-1]))
    hashes, own = rolled(words.hashes, window)[at], ids[words.text[at]]
    order = np.lexsort((own, hashes))
    at, hashes, own = at[order], hashes[order], own[order]
    firsts, many = _runs(hashes)
    earliest = own == np.repeat(own[firsts], many)
    return hashes[earliest], own[earliest], at[earliest], at[~earliest]


def _repeats(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Windows that a document with a smaller id has, too."""
    firsts, many = _runs(hashes)
    return ranks > np.repeat(np.minimum.reduceat(ranks, firsts), many)


# A bucket's entries differ in the high half of the hash already, and a false hit only costs a comparison of windows.
BLOCK_SEARCH = Search(_probes, _hits, np.uint32, np.int8)
WINDOW_SEARCH = Search(_windows, _repeats, np.uint64, np.int64)


def _searched(docs: DataFrame, search: Search, buckets: int, window: int) -> DataFrame:
    """(_row, spans) for all documents with findings: pairs of the first place and the length of each run of places."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch["_row"].to_numpy(), batch["own"].field("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for first, some in text_slices(batch["own"].field("text")):
                words = Words(some)
                hits = words.marked(batch["spans"].slice(first, len(some))) if "spans" in batch.schema.names else None
                hashes, ranks, at, known = search.entries(words, window, ids[first:], hits)
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((at, bucket))
                row, place = rows[first:][words.text], words.places
                sent = [(int(bucket[cut[0]]), len(cut), packed(row[at[cut]]), packed(place[at[cut]]), hashes[cut].astype(search.hash_kind).tobytes(),
                         packed(ranks[cut])) for cut in (order[a : a + n] for a, n in zip(*_runs(bucket[order])))]
                # What is found already passes through any bucket.
                sent += [(group * 7919 % buckets, *found, None, None) for group, *found in _found(row[known], place[known])]
                yield _table(sent, _ENTRIES)

    def meet(table: pa.Table) -> pa.Table:
        rows, places, hashes, ranks, known = [], [], [], [], []
        for batch in table.to_batches():
            for i, many in enumerate(batch["many"].to_pylist()):
                rows.append(unpacked(batch["rows"][i], many, np.int64))
                places.append(unpacked(batch["places"][i], many, np.int32))
                known.append(np.full(many, not batch["hashes"][i].is_valid))
                if batch["hashes"][i].is_valid:
                    hashes.append(np.frombuffer(batch["hashes"][i].as_buffer(), search.hash_kind))
                    ranks.append(unpacked(batch["ranks"][i], many, search.rank_kind))
        found = np.concatenate(known)
        if hashes:
            sent, keys = np.flatnonzero(~found), np.concatenate(hashes)
            order = np.argsort(keys, kind="stable")
            found[sent[order[search.decide(keys[order], np.concatenate(ranks)[order])]]] = True
        return pa.Table.from_batches([_table(_found(np.concatenate(rows)[found], np.concatenate(places)[found]), _FOUND)])

    def spans(table: pa.Table) -> pa.Table:
        found = [(unpacked(b["rows"][i], n, np.int64), unpacked(b["places"][i], n, np.int32)) for b in table.to_batches() for i, n in enumerate(b["many"].to_pylist())]
        rows, places = map(np.concatenate, zip(*found))
        order = np.lexsort((places, rows))
        rows, places = rows[order], places[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (places[1:] != places[:-1])])
        rows, places = rows[new], places[new]
        firsts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (places[1:] != places[:-1] + 1)]))
        pairs = np.stack([places[firsts], np.diff(np.append(firsts, len(places)))], 1).astype(np.int32)
        rows = rows[firsts]
        return pa.table({"_row": pa.array([int(rows[a]) for a, _ in zip(*_runs(rows))], pa.int64()),
                         "spans": pa.array([pairs[a : a + n].tobytes() for a, n in zip(*_runs(rows))], pa.binary())})

    def columns(schema: pa.Schema) -> str:
        return ", ".join(f"{f.name} {({pa.int64(): 'long', pa.int32(): 'int'}).get(f.type, 'binary')}" for f in schema)

    found = docs.mapInArrow(send, columns(_ENTRIES)).groupBy("bucket").applyInArrow(meet, columns(_FOUND))
    return found.groupBy("documents").applyInArrow(spans, "_row long, spans binary")


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Documents are dealt by _row and not sorted: only the findings of a part have to fit into memory."""
    return docs.join(spans.hint("shuffle_hash"), "_row", how)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add n_words, n_removed and kept_text, the text without passages that a document with a smaller doc_id has, too.

    A passage is `window` or more words in a row; every word inside one goes. What counts are the texts as given, not what
    is left of them. Words are runs of anything but ASCII white space, and kept ones are joined by single spaces. A null
    text has no words. Rows that share a doc_id are one document, and rows without one come after all others. All columns
    are kept; own columns of the three names are replaced. `docs` has to be a stored table."""
    docs = numbered(enclosed(docs.drop("n_words", "n_removed", "kept_text")))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("own.text")), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1
    probed = docs.select("_row", F.struct("own.doc_id", "own.text").alias("own"))
    hits = stored(_searched(probed, BLOCK_SEARCH, buckets, window), "passages")
    # Both joins take the documents as they are, so that Spark deals them once.
    repeats = _searched(_with_spans(docs, hits, "inner"), WINDOW_SEARCH, buckets, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in text_slices(batch["own"].field("text")):
                many, left = [], []
                for text, spans in zip(some.cast(pa.large_binary()), batch["spans"].slice(first, len(some))):
                    words, kept, end = text.as_py().split(), [], 0
                    for start, windows in np.frombuffer(spans.as_buffer(), np.int32).reshape(-1, 2).tolist() if spans.is_valid else ():
                        kept += words[end:start]
                        end = start + windows + window - 1
                    kept += words[end:]
                    many.append((len(words), len(words) - len(kept)))
                    left.append(b" ".join(kept))
                yield pa.RecordBatch.from_arrays(
                    [batch["own"].slice(first, len(some)), *(pa.array(n, pa.int64()) for n in zip(*many)), pa.array(left, pa.binary()).cast(pa.string())],
                    ["own", "n_words", "n_removed", "kept_text"])

    added = StructType().add("own", docs.schema["own"].dataType).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return _with_spans(docs, repeats, "left").mapInArrow(keep, added).select("own.*", "n_words", "n_removed", "kept_text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus: how many words are repeated passages, and a digest of what is left."""
    docs = remove_repeats(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
