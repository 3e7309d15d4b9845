"""Byte-pair encoding of whole texts by their distinct words.

A byte-level tokenizer never joins a letter to a following space, so a text cut before each single space can
be encoded piece by piece. Texts repeat their words, so a task encodes every distinct piece once, keeps those
that recur in a bounded memo, and assembles the ids of all texts with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speedtrace.llm.shingles import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
SPECIAL_TEXT = "<|endoftext|>"
MEMO_BYTES = 32_000_000
WORD_BYTES = 200  # what a remembered word takes besides its letters
RUN_WORDS = 200

# First and last bytes of the UTF-8 forms of Unicode white space (a superset: letters can share them).
_SPACE_FIRST = np.isin(np.arange(256), [*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3])
_SPACE_LAST = np.isin(np.arange(256), [*range(9, 14), 32, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])

#: Encodes texts on their own: their ids end to end, and the number of ids of each text.
EncodeTexts = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(tokenizer: str | None = None) -> str:
    """The given tokenizer file, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def flattened(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum())), sizes


def library_encoder(path: str) -> EncodeTexts:
    """Encode with the `tokenizers` library, without truncation, padding or added special tokens.

    A call for each short word costs more than the word, so plain words go in joined runs and the byte lengths
    of the tokens tell where each word ends.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    widths = np.zeros(max(vocabulary.values()) + 2, np.int64)
    for token, i in vocabulary.items():
        widths[i] = len(token)

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def plain(word: str) -> bool:
        return len(word) > 1 and word[0] == " " and not word[1].isspace() and not word[-1].isspace() and "<|" not in word

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.fromiter(map(plain, texts), bool, len(texts))
        words = [t for t, j in zip(texts, joined) if j]
        word_ids, _ = flattened(ids_of(["".join(words[i : i + RUN_WORDS]) for i in range(0, len(words), RUN_WORDS)]))
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
        word_sizes = np.diff(np.searchsorted(np.cumsum(widths[word_ids]), word_ends, "right"), prepend=0)
        other_ids, other_sizes = flattened(ids_of([t for t, j in zip(texts, joined) if not j]))
        sizes = np.empty(len(texts), np.int64)
        sizes[joined], sizes[~joined] = word_sizes, other_sizes
        ids = np.empty(len(word_ids) + len(other_ids), np.int32)
        of_word = np.repeat(joined, sizes)
        ids[of_word], ids[~of_word] = word_ids, other_ids
        return ids, sizes

    return encode


class WordCodec:
    """Encodes Arrow string arrays; `encode` gives the ids of a list of texts and defines the result.

    Words that recur are remembered up to a number of bytes. Those that occur once among some texts, as most words of a
    large corpus do, are forgotten with these texts."""

    def __init__(self, encode: EncodeTexts, memo_bytes: int = MEMO_BYTES):
        self.encode_texts = encode
        self.memo_bytes = memo_bytes
        self.forget()

    def forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.held = 0
        self.known = self.used = 0
        self.flat = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 14, np.int32)
        self.sizes = np.zeros(1 << 14, np.int32)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words and return the slots that hold their ids."""
        ids, sizes = self.encode_texts(words)
        total, first = int(sizes.sum()), self.known
        self.known += len(words)
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(total, len(self.flat)), np.int32)])
        if self.known > len(self.starts):
            more = np.zeros(max(len(words), len(self.starts)), np.int32)
            self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        self.flat[self.used : self.used + total] = ids
        self.sizes[first : self.known] = sizes
        self.starts[first : self.known] = self.used + np.cumsum(sizes) - sizes
        self.used += total
        return np.arange(first, self.known)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of the first text, ids of some texts end to end, offsets of each text's ids)."""
        for at, some in text_slices(texts):
            yield at, *self._encode(some)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        pieces = lists.flatten()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = pieces.dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        slots = np.fromiter(map(self.memo.get, words, repeat(-1)), np.int32, len(words))
        new = np.flatnonzero(slots < 0)
        recur = np.bincount(codes, minlength=len(words))[new] > 1
        names = [words[i] for i in new[recur]]
        slots[new[recur]] = self._learn([" " + w for w in names])
        self.memo.update(zip(names, slots[new[recur]].tolist()))
        self.held += sum(map(len, names)) + WORD_BYTES * len(names)
        kept = self.known, self.used
        slots[new[~recur]] = self._learn([" " + words[i] for i in new[~recur]])
        slots = slots[codes]
        first = pieces.take(pa.array(bounds[:-1])).dictionary_encode()
        slots[bounds[:-1]] = self._learn(first.dictionary.to_pylist())[first.indices.to_numpy()]

        whole = self._undivided(texts, coded.dictionary, codes, bounds)
        sizes = self.sizes[slots]
        ends = np.cumsum(sizes, dtype=np.int64)
        offsets = np.concatenate([[0], ends[bounds[1:] - 1]])
        ids = self.flat[np.repeat(self.starts[slots] - (ends - sizes), sizes) + np.arange(ends[-1])]
        self.known, self.used = kept
        if self.held > self.memo_bytes:
            self.forget()
        if len(whole):
            parts = np.split(ids, offsets[1:-1])
            own, sizes = self.encode_texts(texts.take(pa.array(whole)).to_pylist())
            for i, part in zip(whole, np.split(own, np.cumsum(sizes)[:-1])):
                parts[i] = part
            ids = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, offsets

    @staticmethod
    def _undivided(texts: pa.Array, words: pa.Array, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Texts that can't be cut at spaces: a space inside or at the end of a run of white space, or special text."""
        _, places, data = words.buffers()
        at = np.frombuffer(places, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(1, np.uint8)
        empty = at[1:] == at[:-1]
        last = len(data) - 1
        starts = empty | _SPACE_FIRST[data[np.minimum(at[:-1], last)]]
        ends = empty | _SPACE_LAST[data[np.clip(at[1:] - 1, 0, last)]]
        ended = ends[codes]
        ended[bounds[:-1]] &= ~empty[codes[bounds[:-1]]]
        joined = np.zeros(len(codes), bool)
        joined[1:] = ended[:-1] & starts[codes[1:]]
        joined[bounds[:-1]] = False
        odd = np.add.reduceat(joined, bounds[:-1]) > 0
        return np.flatnonzero(odd | pc.match_substring(texts, SPECIAL_TEXT).to_numpy(zero_copy_only=False))


_CODECS: dict[str, WordCodec] = {}


def library_codec(path: str) -> WordCodec:
    """The Python worker's codec for a tokenizer file; its bounded memo serves the worker's next tasks too."""
    if path not in _CODECS:
        _CODECS[path] = WordCodec(library_encoder(path))
    return _CODECS[path]
