"""Word positions and hashes of whole Arrow text columns, computed with numpy inside Spark tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are hashed in slices of bounded size, so a task's memory does not grow
with the number of rows in a batch; one text longer than a slice forms a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = self._powers(self.base, size)
            self.down = self._powers(pow(self.base, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)


_BYTES = _Powers(0x9E3779B97F4A7C15)
_WORDS = _Powers(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray
    """The texts' bytes, one text after the other."""
    start: np.ndarray
    end: np.ndarray
    """Byte range of each word in ``data``."""
    first: np.ndarray
    """Index of each text's first word; one more entry than texts."""

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _BYTES.upto(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z first. A null text has none."""
    texts = texts.cast(pa.string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words; runs may cross from one text into the next."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _WORDS.upto(len(word_hashes) + 1)
    total = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * up[:-1], out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose ``column`` holds at most ``most`` bytes, or a single row."""
    if not batch.num_rows:
        return
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(total):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
