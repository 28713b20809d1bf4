"""Memories of Python workers: bounded in bytes, and given back when a task ends."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Set
from functools import wraps

import pyarrow as pa

# Bytes that one memory of a Python worker may take, by estimate.
MEMORY_BYTES = 32 << 20
# An entry's own cost: table slots, and the headers of word and value.
ENTRY_BYTES = 150


class BatchMemory:
    """Remembers what ``compute`` returns for a list of words.

    Once half of ``limit`` is full, a new table begins.  Words of the table
    before it move over when they come again, the others go with it.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = MEMORY_BYTES):
        self.compute, self.limit = compute, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def of(self, words: Set[str]) -> dict[str, bytes]:
        """A table that holds at least ``words``; good until the next call."""
        if self.size > self.limit // 2:
            self.older, self.known, self.size = self.known, {}, 0
        missing = words - self.known.keys()
        again = missing & self.older.keys()
        found = {word: self.older[word] for word in again}
        new = list(missing - again)
        found.update(zip(new, self.compute(new)))
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY_BYTES * len(found)
        self.known.update(found)
        return self.known


def gives_back(*caches: Callable[[], None]) -> Callable:
    """Decorate a function over a task's batches: afterwards, clear ``caches`` and return free memory to the system.

    A Python worker outlives its task.  What it keeps is missing to the next
    stage, whose tasks may run in other workers of the same executor.
    """

    def decorate(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
        @wraps(run)
        def whole_task(batches: Iterator) -> Iterator:
            yield from run(batches)
            # The function's own variables have gone by now.
            for clear in caches:
                clear()
            pa.default_memory_pool().release_unused()
            getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)(0)

        return whole_task

    return decorate
