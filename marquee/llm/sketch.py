"""A count-min sketch that tells which hashes may occur in more than one document.

Each task counts its own hashes, Spark adds the partial sketches up, and every
cell that counts two or more becomes one bit.  Cells only ever count too many,
so no repeated hash is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices

#: Most cells in all rows together.  A cell takes one bit of what is broadcast, so that never exceeds 256 MB;
#: a fuller sketch lets more hashes pass.
MOST_CELLS = 1 << 31
#: Cells whose numbers share all but the last 16 bits; a task sends each block's cells in one row.
_BLOCK = 1 << 16
#: Hashes that a task counts before it reports them.
_HELD = 2_000_000


def cells_of(hashes: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Each hash's cell in every row of the sketch; the rows follow one another."""
    rows = [(hashes >> np.uint64(31 * i)) % np.uint64(width) + np.uint64(i * width) for i in range(depth)]
    return np.stack(rows).astype(np.int64)


def repeated_hashes(
    documents: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], expected: int, depth: int = 2
) -> tuple[np.ndarray, int]:
    """The sketch's bits and the number of cells in a row, for about ``expected`` hashes.

    ``hashes_of`` gives the hashes of a batch of ``documents``, once for each
    document that has them.
    """
    width = _BLOCK
    while width < min(8 * expected, MOST_CELLS // depth):
        width *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.int64)], 0

        def report() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            blocks, first = np.unique(cells >> 16, return_index=True)
            stops = [*first.tolist(), len(cells)]
            places, twice = cells.astype("<u2"), counts > 1
            parts = [(places[i:j], twice[i:j]) for i, j in zip(stops[:-1], stops[1:], strict=True)]
            columns = [pa.array(blocks), pa.array([x.tobytes() for x, _ in parts], pa.binary()), pa.array([x[y].tobytes() for x, y in parts], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["block", "cells", "repeated"])

        for batch in batches:
            for part in slices(batch):
                held.append(cells_of(hashes_of(part), width, depth).ravel())
                size += len(held[-1])
                if size > _HELD:
                    yield report()
                    held, size = [np.empty(0, np.int64)], 0
        yield report()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}  # 1: counted once, 2: more often
        for batch in batches:
            for block, cells, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = seen.setdefault(block, np.zeros(_BLOCK, np.uint8))
                at = np.frombuffer(cells, "<u2")
                counts[at] = np.minimum(counts[at] + 1, 2)
                counts[np.frombuffer(twice, "<u2")] = 2
        for block, counts in seen.items():
            bits = np.packbits(counts > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([bits], pa.binary())], names=["block", "bits"])

    counted = documents.mapInArrow(count, "block long, cells binary, repeated binary")
    repeated = counted.repartition("block").mapInArrow(add_up, "block long, bits binary")
    bits = np.zeros((depth * width // _BLOCK, _BLOCK // 8), np.uint8)
    for row in repeated.toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel(), width


def may_repeat(bits: np.ndarray, width: int, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the sketch counts at least twice; the lowest bit of a byte comes first."""
    cells = cells_of(hashes, width, len(bits) * 8 // width)
    return ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0)


def text_bytes(documents: DataFrame) -> int:
    """Bytes of all texts."""
    return documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
