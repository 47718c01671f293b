"""Texts of Arrow batches as numpy arrays: bytes, words and 64-bit hashes.

A word is a run of bytes other than space and U+0009 to U+000D. Hashes are
polynomial in the bytes, so the hash of any span comes from two prefix sums. Such
hashes can be equal for different long spans of a regular pattern, so spans over
LONG bytes get a hash of another kind.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

LONG = 256
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}
_stages: set[int] = set()  # that this worker has begun
#: Functions that clear what a worker remembers from one task to the next of a stage.
forget: list[Callable[[], None]] = [_powers.clear]


def release_leftovers() -> None:
    """Forget what earlier stages remembered, and give freed memory back, when this worker begins with another stage.

    Spark's Python workers live on from stage to stage, and otherwise keep as much
    memory as any stage so far needed.
    """
    task = TaskContext.get()
    if task and task.stageId() not in _stages:
        _stages.add(task.stageId())
        for clear in forget:
            clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries have none
        if trim:
            trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about ``max_bytes`` of text each.

    Arrays for that much text are small enough to stay in a core's cache for the most part.
    """
    release_leftovers()
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // max_bytes)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more entry for the end). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base)
        have[0] = 1
        _powers[int(base)] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


class Hasher:
    """Hashes of spans of one byte array; ``fold`` makes A-Z equal to a-z."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        self.data, self.fold = data, fold
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _VALUES)[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])
        for k in np.flatnonzero(end - start > LONG):
            span = self.data[start[k] : end[k]].tobytes()
            out[k] = xxhash.xxh3_64_intdigest(span.lower() if self.fold else span)
        return out


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    #: Index of each text's first word, and one more entry for the end.
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Where the words of all texts lie; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = begins.copy()
    np.logical_and(inside[:-1], ~inside[1:], out=ends)
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(start, offsets))


def rolling(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``runs``, from prefix sums: as fast for long runs as for short ones."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power(_BASE, len(hashes)), dtype=np.uint64)])
    text = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix((sums[size:] - sums[:n])[whole] * _power(_INVERSE, n)[whole]), whole


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[whole]), whole
