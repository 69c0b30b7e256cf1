"""What tokenizers over byte-level vocabularies have in common."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# White space as Unicode defines it, for use inside a character class, and what only Python counts as such.
SPACE = r"\t-\r \x85\xa0  -     　"
NOT_SPACE = "\x1c\x1d\x1e\x1f"
# Words of one cache generation, of which there are two: about 50 MB each.
REMEMBERED = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class RememberedWords(dict):
    """Maps words to their encodings, which it computes when asked for the first time.

    Most words of a corpus repeat. When ``REMEMBERED`` words are held, they
    become the older generation, and those not asked for again until the next
    change are forgotten.
    """

    def __init__(self, encode):
        self._encode, self._older = encode, {}

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        found = self._older.get(word)
        self[word] = found = self._encode(word) if found is None else found
        return found


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Token IDs, given as little-endian 32-bit integers, as one list for each text."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32()))


def of_ids(digest: Callable, kind: str):
    """A column function that applies ``digest`` to lists of token IDs as little-endian 32-bit integers."""

    def digests(ids: pa.Array) -> pa.Array:
        data, ends = memoryview(ids.values.to_numpy().astype("<i4")).cast("B"), ids.offsets.to_pylist()
        return pa.array([digest(data[4 * start : 4 * stop]) for start, stop in zip(ends, ends[1:], strict=False)], pa.int64() if kind == "long" else pa.string())

    return F.arrow_udf(digests, kind)
