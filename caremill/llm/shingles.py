"""Word n-grams (shingles) as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from caremill.llm.arrays import lengths_to_offsets, iter_slices, to_utf8_bytes

# Words up to this length use vectorised hashing, eight bytes at a time. The rare longer ones are hashed individually.
_MAX_SHORT_WORD_BYTES = 32
_SPACE_PADDING = b" " * 8
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_set(
    text: bytes, width: int, word_hash: Callable[[bytes], int] | None = None
) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word n-grams. A shorter text yields a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text without words has no shingles.
    Sets built with a custom ``word_hash`` are only comparable with sets built with the same function.
    """
    words = text.lower().split()
    hashes = (
        np.fromiter(map(word_hash, words), np.uint64)
        if word_hash
        else _hash_words(b" ".join(words))[0]
    )
    return _shingles_from_hashes(hashes, width)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Compute :func:`shingle_set` for each text in a batch, using vectorised hashing. Null is treated as empty text."""
    return [
        shingles
        for batch_slice in iter_slices(texts)
        for shingles in _shingle_slice(batch_slice, width)
    ]


def _shingle_slice(texts: pa.Array, width: int) -> list[np.ndarray]:
    lowered = to_utf8_bytes(pc.ascii_lower(texts))
    hashes, word_starts = _hash_words(b" ".join(lowered))
    bounds = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) + 1 for text in lowered])
    )
    ngram_hashes = _hash_ngrams(hashes, width)
    return [
        (
            _sorted_unique(ngram_hashes[start : end - width + 1])
            if end - start >= width
            else _shingles_from_hashes(hashes[start:end], width)
        )
        for start, end in pairwise(bounds.tolist())
    ]


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting byte offset of each word."""
    padded = b"".join([b" ", text, _SPACE_PADDING])
    byte_values = np.frombuffer(padded, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T.copy()
    uint64_windows = np.ndarray(len(text), "<u8", padded, offset=1, strides=1)

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # Words contain no spaces, so after the XOR and mask only the bytes past the end of a word are zero.
        return (uint64_windows[start] ^ int.from_bytes(_SPACE_PADDING)) & _PREFIX_MASKS[
            np.minimum(end - start, 8)
        ]

    hashes, pending = splitmix64(read_block(starts, ends)), np.flatnonzero(
        ends - starts > 8
    )
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        start, end = starts[pending] + offset, ends[pending]
        hashes[pending] = splitmix64(hashes[pending] ^ read_block(start, end))
        pending = pending[end - start > 8]
    long_words = (
        text[start:end]
        for start, end in zip(starts[pending].tolist(), ends[pending].tolist())
    )
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return hashes, starts


def _shingles_from_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    return (
        _sorted_unique(_hash_ngrams(hashes, min(width, len(hashes))))
        if len(hashes)
        else hashes
    )


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += hashes[offset : offset + count]
    return splitmix64(ngram_hashes)


def _sorted_unique(shingles: np.ndarray) -> np.ndarray:
    shingles = np.sort(shingles)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
