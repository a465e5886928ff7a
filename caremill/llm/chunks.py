"""Cache token ids so that each distinct word is encoded once per worker instead of once per occurrence.

Tokenizers that pre-tokenize text into letters, digits, punctuation and whitespace never merge across certain
boundaries. Texts are split at those boundaries into *chunks*, typically a word with its leading space.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.arrays import lengths_to_offsets

# The cache stops growing at this size, by which point it already holds the frequent words.
MEMO_BYTES = 64 << 20

# Appending to an Arrow array copies it, so the cache is stored in pages. A page is full once it reaches this size.
_PAGE_BYTES = 1 << 20

# Number of hash slots. A batch is compared only against cached chunks whose slot occurs in that batch.
_SLOTS = 1 << 20

_MAX_CACHED_CHUNK_LENGTH = 64
_ENCODE_BATCH_SIZE = 2000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PAGE_SCHEMA = pa.schema(
    {"slot": pa.int32(), "chunk": pa.string(), "ids": _TOKEN_IDS_TYPE}
)


def _byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that form a chunk boundary: an ASCII letter followed by an ASCII
    non-letter, or a non-whitespace character followed by a space."""
    is_letter = _byte_mask(string.ascii_letters.encode())
    is_ascii = np.arange(256) < 0x80
    is_whitespace_end = _byte_mask(
        bytes(chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace())
    )
    return np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        ~is_whitespace_end, _byte_mask(b" ")
    )


_IS_CHUNK_BOUNDARY = _build_boundary_table().ravel()


class ChunkCache:
    """Encode whole texts by caching the results of a function that encodes a list of chunks.

    A text containing any of the ``special_tokens`` is passed to ``encode_fn`` as a single chunk.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[list[int]]],
        special_tokens: Sequence[str],
    ) -> None:
        self._encode = encode_fn
        self._unbreakable = special_tokens
        self._pages = [pa.record_batch([[], [], []], schema=_PAGE_SCHEMA)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text, treating null as an empty string."""
        chunks, first_chunk_indices = self._cut(texts.fill_null("").cast(pa.string()))
        dict_encoded = chunks.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_chunk_indices), ids.values
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return all chunks, as new offsets into the concatenated texts, and the index of each text's first chunk."""
        lengths = pc.binary_length(texts).to_numpy()
        starts = lengths_to_offsets(lengths)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
            0
        ].as_buffer()
        text_bytes = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = _IS_CHUNK_BOUNDARY[
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        ]
        for token in self._unbreakable:
            for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[starts[text_index] : starts[text_index + 1]] = False
        is_boundary[starts] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), joined
        ), offsets.searchsorted(starts)

    def _look_up(self, distinct_chunks: pa.StringArray) -> pa.ListArray:
        slots = (
            np.fromiter(
                map(hash, distinct_chunks.to_numpy(zero_copy_only=False)), np.int64
            )
            % _SLOTS
        ).astype(np.int32)
        candidates = self._entries_in(slots)
        match_indices = pc.index_in(candidates["chunk"], value_set=distinct_chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_chunks), bool)
        is_miss[hit_indices] = False
        misses = distinct_chunks.filter(is_miss)
        batches = (
            misses.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            for start in range(0, len(misses) + 1, _ENCODE_BATCH_SIZE)
        )
        new_ids = pa.concat_arrays(
            [pa.array(self._encode(batch), _TOKEN_IDS_TYPE) for batch in batches]
        )
        all_ids = pa.concat_arrays(
            [candidates["ids"].filter(match_indices.is_valid()), new_ids]
        )
        if sum(page.nbytes for page in self._pages) < MEMO_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_CHUNK_LENGTH
            )
            self._remember(
                pa.record_batch(
                    [slots[is_miss], misses, new_ids], schema=_PAGE_SCHEMA
                ).filter(is_cacheable)
            )
        return all_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _entries_in(self, slots: np.ndarray) -> pa.RecordBatch:
        slot_mask = np.zeros(_SLOTS, bool)
        slot_mask[slots] = True
        return pa.concat_batches(
            [
                page.take(np.flatnonzero(slot_mask[page["slot"].to_numpy()]))
                for page in self._pages
            ]
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._pages[-1].nbytes < _PAGE_BYTES:
            entries = pa.concat_batches([self._pages.pop(), entries])
        self._pages.append(entries)
