"""Fill-in-the-middle training texts, cut at code points that are found eight bytes at a time.

The UTF-8 bytes of many texts are viewed as 64-bit words. Arithmetic on a whole word marks the bytes that end a code
point, and the marks of each word are counted. The running sum of these counts leads to the word that holds the n-th end,
and the sums inside this word to its byte. No text is decoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedtrace.llm.shingles import text_slices
from speedtrace.llm.tables import corpus_table, enclosed

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN_FROM = 90  # percent of texts that are cut
SUFFIX_FIRST = 20  # percent of the cut ones that begin with the suffix
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


class CodePoints:
    """Ranks and places of the code points in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        # A word beyond the end, whose zero bytes begin code points, closes the last one.
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        # A byte continues a code point if its highest bits are 10.
        begins = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & _ONES
        # A byte ends a code point if the next one begins another.
        self.ends = begins[:-1] >> np.uint64(8) | begins[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """The code points that end before each byte."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.ends[word] & (np.uint64(1) << np.uint64(8) * byte) - np.uint64(1))

    def after(self, ranks: np.ndarray) -> np.ndarray:
        """The byte behind the n-th code point, counted from 1."""
        word = np.searchsorted(self.before, ranks, "left") - 1
        wanted = (ranks - self.before[word]).astype(np.uint64)
        # Each byte of the product is the number of ends up to that byte; those that fall short stand before the wanted one.
        reached = ((self.ends[word] * _ONES | _HIGH) - wanted * _ONES) & _HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def _drawn(doc_id: int | None) -> bytes:
    return hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).digest()[:16]


def _forms(texts: pa.Array, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """0 for plain texts, 1 for those that begin with the prefix, 2 for those that begin with the suffix."""
    plain = (sizes == 0) | (draws[:, 2] % 100 >= PLAIN_FROM)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    return np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to documents.

    n is the text's number of code points. Two cuts drawn from the document id part it into prefix, middle and suffix.
    The output is `<P>prefix<S>suffix<M>middle` (form psm) or `<S>suffix<P>prefix<M>middle` (spm). One text in ten stays
    as it is (plain, with null lengths), and so do empty ones, null ones, which count as empty, and those that hold a mark.
    Rows without an id draw the same cuts. All columns are kept; own columns of the five names are replaced."""
    docs = enclosed(docs.drop("n", "form", "prefix_chars", "middle_chars", "output"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["own"].field("text")):
                ids = batch["doc_id"].slice(first, len(texts))
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                points = CodePoints(data)
                ranks = points.count(offsets)
                n = np.diff(ranks)
                draws = np.frombuffer(b"".join(map(_drawn, ids.to_pylist())), ">u4").reshape(-1, 4).astype(np.int64)
                cuts = np.sort(draws[:, :2] % (n + 1)[:, None], 1)
                forms = _forms(texts, n, draws)
                at = np.where(cuts > 0, points.after(np.maximum(ranks[:-1, None] + cuts, 1)), offsets[:-1, None])
                outputs, raw = [], memoryview(data)
                for form, a, (b, c), d in zip(forms.tolist(), offsets[:-1].tolist(), at.tolist(), offsets[1:].tolist()):
                    parts = {0: (raw[a:d],), 1: (b"<P>", raw[a:b], b"<S>", raw[c:d], b"<M>", raw[b:c]),
                             2: (b"<S>", raw[c:d], b"<P>", raw[a:b], b"<M>", raw[b:c])}[form]
                    outputs.append(b"".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["own"].slice(first, len(texts)), pa.array(n), pa.array(np.array(["plain", "psm", "spm"], object)[forms], pa.string()),
                     pa.array(cuts[:, 0], mask=forms == 0), pa.array(cuts[:, 1] - cuts[:, 0], mask=forms == 0), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["own", "n", "form", "prefix_chars", "middle_chars", "output"])

    added = (StructType().add("own", docs.schema["own"].dataType).add("n", "long").add("form", "string").add("prefix_chars", "long")
             .add("middle_chars", "long").add("output", "string"))
    return docs.withColumn("doc_id", F.col("own.doc_id").cast("long")).mapInArrow(cut, added).select("own.*", *added.names[1:])


def restored(output: Column, form: Column) -> Column:
    """The text that an output of a form was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document of the corpus into a fill-in-the-middle text and back; both as digests."""
    rows = fill_in_middle(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
