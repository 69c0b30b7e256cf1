"""Arrow batches of bounded size for Python workers, and a bounded memory of words."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# What Spark sends to a Python worker at once.
ARROW_BYTES = 4 << 20
# Text held by one slice; a single longer text is a slice of its own.
SLICE_BYTES = 1 << 20
# What the remembered words of one Python worker take at most, besides the words of one slice.
MEMORY_BYTES = 192 << 20
# New words that are encoded at once.
TOGETHER = 2_000
# Python's own objects for one remembered word.
_ENTRY_BYTES = 250


def bound_batches(spark: SparkSession, most: int = ARROW_BYTES) -> None:
    """Have the session send at most ``most`` bytes at once to Python workers, or one row.

    By default it is 64 MB, which an executor holds several times over for each of its cores.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{most}b")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that each part has at most ``most`` bytes of text or one row.

    Spark sends up to 10,000 rows at once, whatever their length. Working on small parts keeps the
    memory of a worker independent of how long the texts are together.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


@contextmanager
def without_collector() -> Iterator[None]:
    """Pause Python's cyclic garbage collector, which walks through all remembered words time and again.

    Only for code that makes no reference cycles.
    """
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class WordMemory:
    """Keeps what ``encode`` gives for each word, as most words of a corpus repeat.

    ``encode`` takes a list of words and returns as many results, each a tuple of bytes. When the
    results take more than ``most`` bytes, the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[tuple[bytes, ...]]], most: int = MEMORY_BYTES):
        self._encode, self._most = encode, most
        self._known: dict[str, tuple[bytes, ...]] = {}
        self._size = 0

    def __call__(self, words: Iterable[str]) -> dict[str, tuple[bytes, ...]]:
        """A dictionary that holds at least ``words``; valid until the next call."""
        if self._size > self._most:
            self._known, self._size = {}, 0
        new = list(set(words).difference(self._known))
        for start in range(0, len(new), TOGETHER):
            part = new[start : start + TOGETHER]
            for word, found in zip(part, self._encode(part), strict=True):
                self._known[word] = found
                self._size += _ENTRY_BYTES + len(word) + sum(map(len, found))
        return self._known
