"""Caching and memory management for Python workers.

Spark reuses workers for the lifetime of an application, and their memory counts towards the executor's. Any memory
that one job leaves allocated is therefore unavailable to all later jobs.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


class _CacheEntry(NamedTuple):
    arguments: tuple
    value: object
    stage: int | None


_WORKER_CACHE: dict[Callable, _CacheEntry] = {}


def kept_while_used(factory: Callable[..., T], *arguments: object) -> T:
    """Return ``factory(*arguments)``, cached per worker and evicted after a batch of a stage that does not use it."""
    entry = _WORKER_CACHE.get(factory)
    value = (
        entry.value if entry and entry.arguments == arguments else factory(*arguments)
    )
    _WORKER_CACHE[factory] = _CacheEntry(arguments, value, _current_stage_id())
    return value


def call_and_release(function: Callable[..., T], *arguments: object) -> T:
    result = function(*arguments)
    _release_memory()
    return result


def map_and_release(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    yield from function(batches)
    _release_memory()


def _release_memory() -> None:
    """Evict cache entries from earlier stages and return freed memory to the OS.

    Arrow and numpy use separate allocators. Both retain freed blocks, and neither can reuse the other's.
    """
    if stale_keys := [
        factory
        for factory, entry in _WORKER_CACHE.items()
        if entry.stage != _current_stage_id()
    ]:
        for factory in stale_keys:
            del _WORKER_CACHE[factory]
        gc.collect()
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def _current_stage_id() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None
