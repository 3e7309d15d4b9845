"""Words of whole texts and rolling hashes over them, computed for many texts at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 6_000_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the splitmix64 finaliser), so that near values get unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on after their task, and others need the memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Some texts at a time, of `most` bytes together or a single longer one, with the place of the first. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, texts.slice(at, to - at)
        at = to
    give_back_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, all words end to end by number, and each text's offsets.

    Words are runs of anything but ASCII white space. An empty string may be among the distinct words but never among
    a text's words."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] > 0 if len(codes) else np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    return coded.dictionary, codes[real], offsets


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """As split_words, with A-Z in lower case."""
    return split_words(pc.ascii_lower(texts))


def hashed_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


def rolled(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the `width` words from each place on; the last places, with fewer words after them, have no meaning."""
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        some = sums[: len(words) - k]
        some *= _GOLDEN
        some += words[k:]
    return mixed(sums)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, one without words has none."""
    for _, some in text_slices(texts):
        distinct, codes, offsets = word_codes(some)
        words = hashed_words(distinct)[codes]
        shingles = rolled(words, width)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:
                whole = np.zeros(min(1, b - a), np.uint64)
                for w in words[a:b]:
                    whole = mixed(whole * _GOLDEN + w + np.uint64(b - a))
                yield whole
