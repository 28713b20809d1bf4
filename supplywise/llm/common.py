"""Shared pieces: word splitting, word hashing, bounded Arrow batches and lineage cuts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.session import checkpoint_root, ship_package

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BATCH_BYTES = 4 << 20
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def python_ready(spark: SparkSession) -> None:
    """Ship the package to the workers and bound Arrow batches by bytes.

    A batch of 10,000 long texts can exceed an executor's memory; a limit in
    bytes holds for any text length.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage with files every executor can reach, and gives the
    planner the exact size, so it broadcasts only what is small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/settled-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Odd, so that multiplying by one loses nothing.
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, _SLICE + 1024)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def _slices(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        end = at + _SLICE
        if end < len(data):
            cut = _NEXT_SPACE.search(data, end)
            end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, in order.

    A polynomial hash of every word comes from one running sum over the
    bytes; long texts go in slices that end at white space, so memory stays
    bounded.
    """
    parts = []
    for piece in _slices(data):
        raw = np.frombuffer(piece, dtype=np.uint8)
        space = np.ones(len(raw) + 2, dtype=bool)
        space[1:-1] = _SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
        parts.append(mix64((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words of ``text``, A-Z lower-cased.

    A text with fewer words gives one hash of its whole sequence; one without
    words, or null, gives none.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    hashes = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k : count + k] * _BYTE_CODES[k]
    total = np.sort(mix64(total))
    return total[np.append(True, total[1:] != total[:-1])]
