"""Bytes-like slicing of arbitrarily large files, keeping only a few blocks in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_MAX_CACHED_BLOCKS = 3


class BlockCachedReader:
    """A file reader with an LRU block cache. Mostly sequential access fetches each block only once."""

    def __init__(self, file: pa.NativeFile, block_bytes: int) -> None:
        self._size = file.size()
        self._block_bytes = block_bytes
        self._block_at = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda start: memoryview(file.read_at(block_bytes, start))
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes | memoryview:
        start, end, _ = span.indices(self._size)
        block_offsets = range(start - start % self._block_bytes, end, self._block_bytes)
        parts = [
            self._block_at(offset)[max(start - offset, 0) : end - offset]
            for offset in block_offsets
        ]
        return parts[0] if len(parts) == 1 else b"".join(parts)


@contextmanager
def opened(path: str, block_bytes: int) -> Iterator[BlockCachedReader]:
    """Open a reader for ``path``, given in the form Spark reports it: with a scheme and not percent-encoded."""
    scheme, _, rest = path.partition(":")
    filesystem, file_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    with filesystem.open_input_file(file_path) as file:
        yield BlockCachedReader(file, block_bytes)
