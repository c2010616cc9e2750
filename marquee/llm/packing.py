"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full sequences.  What
remains is packed by best-fit decreasing: from the longest piece to the
shortest, each goes into the open sequence it fills most tightly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.llm.subwords import SubwordEncoder
from marquee.names import col
from marquee.session import materialize, table_path

END_ID = 1
#: Pieces packed together in one task.
BIN_PIECES = 32_768


def token_pieces(
    documents: DataFrame, tokenizer_file: str, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's token ids, with an end id, cut into pieces of at most ``length``.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and ``doc_tokens``.  A null text counts as an empty one and
    gives the end id alone.  ``tokenizer_file`` must exist on every executor.
    """
    rows = documents.select(col(key).cast("long").alias("doc_id"), col(text).cast("string").alias("text"))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts)
                out: list[tuple] = []
                for doc, n, stop in zip(part.column("doc_id").to_pylist(), counts.tolist(), ends.tolist(), strict=True):
                    for start in range(0, n + 1, length):
                        to = min(start + length, n)
                        crc = zlib.crc32(data[4 * (stop - n + start) : 4 * (stop - n + to)])
                        if start + length > n:  # the end id is in this piece
                            crc, to = zlib.crc32(end, crc), n + 1
                        out.append((doc, start, to - start, crc, n + 1))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return rows.mapInArrow(cut, ", ".join(f"{n} long" for n in names)).withColumnRenamed("doc_id", key)


class _OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, left: int, change: int) -> None:
        i = self.leaves + left
        while i:
            self.count[i] += change
            i >>= 1

    def put(self, window: int, left: int) -> None:
        self.at[left].append(window)
        self._add(left, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``need``, and that capacity."""
        i, count = self.leaves + need, self.count
        while not count[i]:
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if count[2 * i] else 2 * i + 1
        left = i - self.leaves
        self._add(left, -1)
        return self.at[left].pop(), left


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece, by best-fit decreasing; equal lengths keep their order."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, made = _OpenWindows(length), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = free.take(need) if need < length else None
        if found is None:
            found, made = (made, length), made + 1
        window, left = found
        windows[i], offsets[i] = window, length - left
        if left > need:
            free.put(window, left - need)
    return windows, offsets


def pack(pieces: DataFrame, length: int = 2048, key: str = "doc_id", bin_pieces: int = BIN_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``key``, ``start`` and ``length``.

    Pieces are dealt into bins of about ``bin_pieces`` by hash and each bin is
    packed in one task, so no task grows with the data.  The result depends
    only on the pieces, so a repeated task gives the same sequences.
    """
    bins = max(1, -(-pieces.count() // bin_pieces))
    schema = f"{pieces.drop('_bin')._jdf.schema().toDDL()}, sequence_id long, offset long"

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([(key, "ascending"), ("start", "ascending")])
        number = table.column("_bin")[0].as_py()
        windows, offsets = best_fit(table.column("length").to_numpy(), length)
        table = table.drop_columns(["_bin"])
        return table.append_column("sequence_id", pa.array((number << 32) + windows)).append_column("offset", pa.array(offsets))

    return (
        pieces.withColumn("_bin", F.pmod(F.xxhash64(col(key), "start"), F.lit(bins).cast("long")))
        .groupBy("_bin")
        .applyInArrow(packed, schema)
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Documents as pieces packed into sequences of ``length`` tokens; repeated rows are packed each."""
    pieces = token_pieces(documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), length)
    return pack(materialize(pieces, "token-pieces"), length)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), os.environ["TOKENIZER_DIR"])
