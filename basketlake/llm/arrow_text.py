"""Byte-level views of Arrow text columns, for operators that run on NumPy arrays inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task. A batch is cut between rows, so one text longer than
# this is handled alone and whole.
SLICE_BYTES = 4 << 20
KEPT_POWERS = 1 << 20   # powers a Python worker keeps for the next texts

Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def lean(task: Task) -> Task:
    """The same function for ``mapInArrow``, whose memory goes back to the system when it has ended.

    Spark keeps a Python worker for later tasks. What it has freed but not returned would count against
    the executor in every later stage, also in those that run no Python.
    """
    def run(batches):
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # only in glibc
            if trim:
                trim(0)
    return run


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offsets in them; null counts as empty."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def word_spans(in_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; a run never crosses from one text into the next."""
    if not len(in_word):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.zeros(len(in_word) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], in_word[:-1]))
    after = np.concatenate((in_word[1:], [False]))
    starts = np.flatnonzero(in_word & (~before | first[:-1]))
    ends = np.flatnonzero(in_word & (~after | first[1:])) + 1
    return starts, ends


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start+1, ...`` of every run, end to end."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(shift, lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running polynomial sum.

    The sum up to each byte is kept modulo 2**64; a span's hash is the difference of two sums
    divided by the power at its start, so equal spans hash alike wherever they stand.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: np.ndarray):
        forward, inverse = self._tables(len(data) + 1)
        self._inverse = inverse
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=self._sums[1:])

    @classmethod
    def _tables(cls, size: int):
        if len(cls._powers[0]) >= size:
            return cls._powers
        room = max(size, KEPT_POWERS)
        powers = tuple(np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(room - 1, base, np.uint64))))
                       for base in (cls.BASE, pow(cls.BASE, -1, 1 << 64)))
        if room == KEPT_POWERS:
            cls._powers = powers
        return powers

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mixed(raw + (ends - starts).astype(np.uint64))
