"""Vectorised splitting and hashing of the words of Arrow text columns.

Inside a task, a batch of texts is one byte buffer. Words (runs of bytes other than the ASCII
white space 0x20 and 0x09-0x0D) are found and hashed for the whole buffer at once, so that no
Python object is made per word. All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
#: The same words as a regular expression, for JVM and Python expressions.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that are hashed at once; a longer text is still handled whole.
CHUNK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run values[start:end], from prefix sums of a polynomial modulo 2**64."""
    bits = max(16, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, bits)[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, bits)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a few texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of `size` words that lie in one text."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(self.hash))
        at = at[at + size <= last]
        return at, run_hashes(self.hash, at, at + size)


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a text column; a null has none. With `lower`, A-Z count as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), none.astype(np.uint64))
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= inside[1:] != inside[:-1]
    at = np.flatnonzero(edge[:-1])
    ends = np.append(at[1:], len(data))
    word = inside[at]
    start, end = at[word], ends[word]
    return Words(data, start, end, np.searchsorted(start, offsets), run_hashes(_BYTE_VALUE[data], start, end))


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about CHUNK_BYTES, and one text at least."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size) - size) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
