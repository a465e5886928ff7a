"""Byte-level BPE encoding and decoding using the token ids from a ``tokenizers`` JSON file.

Both operations are row-wise and need no shuffle. Null text is encoded as an empty string; null ids decode to one.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from caremill.llm.arrays import unnest
from caremill.llm.chunks import ChunkCache
from caremill.llm.runtime import apply_arrow_udf
from caremill.llm.worker_memory import kept_while_used

# Splits text into pre-tokens. BPE merges never cross a pre-token boundary.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In the vocabulary, printable bytes map to themselves and the rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_TOMBSTONE = -1


def encode(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``ids``, optionally with ``decoded`` in the same pass for a round-trip check.

    Existing columns with those names are replaced.
    """
    tokenizer_json = _read_tokenizer_json(tokenizer_path)
    if not with_decoded:
        return docs.withColumn(
            "ids",
            apply_arrow_udf(partial(_encode, tokenizer_json), "array<int>", "text"),
        )
    result = apply_arrow_udf(
        partial(_encode_and_decode, tokenizer_json),
        "ids array<int>, decoded string",
        "text",
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` from ``ids``. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    return df.withColumn(
        "decoded",
        apply_arrow_udf(
            partial(_decode, _read_tokenizer_json(tokenizer_path)), "string", "ids"
        ),
    )


class Vocabulary:
    """A tokenizer's merge rules and token strings. Special tokens are matched on encode and preserved on decode."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = json.loads(tokenizer_json)
        ids = tokenizer["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        self._around_special = (
            regex.compile(r"(\L<special>)", special=list(self._special))
            if self._special
            else None
        )
        id_to_bytes = {
            token_id: bytes(_CHAR_TO_BYTE[char] for char in token)
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # Both lookup tables end with an extra sentinel entry, used for unknown ids and tombstoned symbols.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._ranks: list[dict[int, int]] = [{} for _ in self._spellings]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank
        self._merged = [ids[left + right] for left, right in merges]
        self._byte_ids = [
            ids[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._memo = ChunkCache(
            lambda chunks: [self._encode_chunk(chunk) for chunk in chunks],
            list(self._special),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        values, offsets = unnest(id_lists)
        ids = values.fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges in ``O(n log n)``, lowest rank first and leftmost on ties.

        Symbols form a doubly linked list, and a min-heap holds the rank and position of adjacent pairs. The heap uses
        lazy deletion: entries invalidated by a merge are skipped when popped, since they no longer match the list.
        """
        ranks, size = self._ranks, len(pretoken)
        symbols = [*map(self._byte_ids.__getitem__, pretoken), _TOMBSTONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            (rank, pos)
            for pos in range(size)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            merged_id = self._merged[rank]
            left = prev_pos[pos]
            right = next_pos[second_pos]
            symbols[pos], symbols[second_pos], next_pos[pos], prev_pos[right] = (
                merged_id,
                _TOMBSTONE,
                right,
                pos,
            )
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        parts = (
            self._around_special.split(chunk)
            if any(map(chunk.__contains__, self._special))
            else [chunk]
        )
        for part in parts:
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pretoken in _pretokenize(part):
                    ids += self.merge(pretoken.encode())
        return ids


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or _find_unsupported_chars().isdisjoint(text):
        return PRETOKENIZE_PATTERN.findall(text)
    masked = "".join(
        "\N{REPLACEMENT CHARACTER}" if char in _find_unsupported_chars() else char
        for char in text
    )
    return [
        text[match.start() : match.end()]
        for match in PRETOKENIZE_PATTERN.finditer(masked)
    ]


@lru_cache(maxsize=1)
def _find_unsupported_chars() -> frozenset[str]:
    """Find letters and digits that ``tokenizers`` splits as symbols because they postdate its Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    alnum_chars = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unassigned_chars = "".join(
        char for char in alnum_chars if unicodedata.category(char) == "Cn"
    )
    alnum_remover = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(r"[\p{L}\p{N}]+"), "removed"
    )
    return frozenset(
        "".join(
            remainder
            for remainder, _ in alnum_remover.pre_tokenize_str(unassigned_chars)
        )
    )


def _read_tokenizer_json(tokenizer_path: str) -> str:
    """Read and validate the tokenizer JSON. It is shipped with the job, so executors need no access to the file."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


_get_cached_vocabulary = partial(kept_while_used, Vocabulary)


def _encode(tokenizer_json: str, texts: pa.Array) -> pa.Array:
    return _get_cached_vocabulary(tokenizer_json).encode(texts)


def _decode(tokenizer_json: str, ids: pa.Array) -> pa.Array:
    return _get_cached_vocabulary(tokenizer_json).decode(ids)


def _encode_and_decode(tokenizer_json: str, texts: pa.Array) -> pa.Array:
    ids = _encode(tokenizer_json, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode(tokenizer_json, ids)], ["ids", "decoded"]
    )
