"""Byte-pair encoding and decoding with a pair occurrence index.

New words stand end to end as one row of symbols. An index maps every mergeable pair to all its
positions. The pair of the lowest rank is merged at all of them at once, and only the lists of the pairs around
these positions change. A merge can only create pairs of higher rank, so ranks are done in ascending order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from speedtrace.llm.tables import corpus_table
from speedtrace.llm.wordcodec import WordCodec, tokenizer_path

INDEX_SYMBOLS = 200_000  # words are indexed together up to so many symbols
# The split pattern of byte-level tokenizers: contractions, then letters, digits and other signs with one space
# before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, as a map back to the byte."""
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PairIndexTokenizer:
    """Encodes and decodes as a byte-level BPE tokenizer file says, special tokens in the text included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, letters = content["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.parts = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.parts[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.parts[i] = token.encode()
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        # (left, right) as one number -> (rank, merged id)
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(vocabulary[left] << 32 | vocabulary[right], (rank, vocabulary[left + right]))
        self.split = regex.compile(PATTERN).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each."""
        done: list[np.ndarray] = []
        symbols: list[int] = []
        word_starts, text_ends, of_byte, before = [], [], self.of_byte, 0

        def merge() -> None:
            self._merge_all(symbols, word_starts)
            done.append(np.array(symbols, np.int32))
            symbols.clear()
            word_starts.clear()

        for text in texts:
            for piece in self.cut(text) if "<|" in text else (text,):
                if piece in self.special:
                    word_starts.append(len(symbols))
                    symbols.append(self.special[piece])
                    continue
                for word in self.split(piece):
                    if len(symbols) > INDEX_SYMBOLS:
                        before += len(symbols)
                        merge()
                    word_starts.append(len(symbols))
                    symbols.extend([of_byte[b] for b in word.encode()])
            text_ends.append(before + len(symbols))
        merge()
        merged = np.concatenate(done)
        left = merged >= 0
        return merged[left], np.diff(np.concatenate([[0], np.cumsum(left)])[np.array(text_ends, np.int64)], prepend=0)

    def _merge_all(self, symbols: list[int], word_starts: list[int]) -> None:
        """Merge in place; a symbol joined to the one on its left becomes -1."""
        n, merges = len(symbols), self.merges
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        for start in word_starts:
            before[start] = -1
            if start:
                after[start - 1] = n
        places: dict[int, list[int]] = {}
        for i in range(n - 1):
            if after[i] < n and (pair := symbols[i] << 32 | symbols[i + 1]) in merges:
                places.setdefault(pair, []).append(i)
        ranks = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(ranks)
        while ranks:
            _, pair = heapq.heappop(ranks)
            left, right, joined = pair >> 32, pair & 0xFFFFFFFF, merges[pair][1]
            at = places.pop(pair)
            for i in sorted(at) if left == right else at:
                j = after[i] if symbols[i] == left else n
                if j >= n or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                k = after[j]
                symbols[i], symbols[j], after[i] = joined, -1, k
                if k < n:
                    before[k] = i
                    if (new := joined << 32 | symbols[k]) in merges:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(ranks, (merges[new][0], new))
                        places[new].append(i)
                if (h := before[i]) >= 0 and (new := symbols[h] << 32 | joined) in merges:
                    if new not in places:
                        places[new] = []
                        heapq.heappush(ranks, (merges[new][0], new))
                    places[new].append(h)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.parts.__getitem__, ids.tolist())).decode("utf-8", "replace")


_TOKENIZERS: dict[str, tuple[PairIndexTokenizer, WordCodec]] = {}


def pair_index_codec(path: str) -> tuple[PairIndexTokenizer, WordCodec]:
    """The Python worker's tokenizer and its word memo, which serve the worker's next tasks too."""
    if path not in _TOKENIZERS:
        tokenizer = PairIndexTokenizer(path)
        _TOKENIZERS[path] = tokenizer, WordCodec(tokenizer.encode)
    return _TOKENIZERS[path]


def _encoded(batches: Iterator[pa.RecordBatch], text: str, path: str) -> Iterator[pa.RecordBatch]:
    """Add ids in place of the text."""
    _, codec = pair_index_codec(path)
    for batch in batches:
        others = batch.drop_columns([text])
        for at, ids, offsets in codec.slices(batch[text]):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*others.slice(at, len(lists)).columns, lists], [*others.schema.names, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ids: str, path: str) -> Iterator[pa.RecordBatch]:
    """Add the text of each row's ids."""
    tokenizer, _ = pair_index_codec(path)
    for batch in batches:
        flat, offsets = batch[ids].values.to_numpy(), batch[ids].offsets.to_numpy()
        texts = [tokenizer.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat, offsets = batch["ids"].values.to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(np.diff(offsets).astype(np.int64)),
            pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])], pa.string()),
            pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in batch["decoded"]], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_texts(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of each whole text (null: none), in place of the text; an own column `ids` is replaced."""
    path = tokenizer_path(tokenizer)
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c != "ids" or c == text))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name != text)
    return docs.mapInArrow(lambda batches: _encoded(batches, text, path), f"{kept}ids array<int>")


def decode_ids(rows: DataFrame, ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add `decoded`, the text of each row's ids (null: empty); an own column of this name is replaced."""
    path = tokenizer_path(tokenizer)
    rows = rows.drop("decoded")
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields)
    return rows.mapInArrow(lambda batches: _decoded(batches, ids, path), f"{columns}decoded string")


def round_trips(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode each text in one pass: doc_id, n_tokens, and the SHA-256 of ids (little-endian unsigned 32-bit) and of the decoded text."""
    path = tokenizer_path(tokenizer)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _digested(_decoded(_encoded(batches, "text", path), "ids", path)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents of the corpus."""
    return round_trips(corpus_table(spark, folder, "documents"))
